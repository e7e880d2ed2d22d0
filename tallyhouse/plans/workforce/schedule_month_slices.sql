SELECT * FROM schedule_slices
