SELECT lower(case_no) AS case_key, line_no,
       min(frozen_on) OVER (PARTITION BY lower(case_no), line_no) AS first_frozen_on,
       frozen_on AS last_frozen_on, order_status, amount_orig
FROM order_list
WHERE case_no IS NOT NULL AND line_no IS NOT NULL AND frozen_on IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY lower(case_no), line_no
    ORDER BY frozen_on DESC, amount_orig DESC NULLS LAST, order_status DESC NULLS LAST) = 1
