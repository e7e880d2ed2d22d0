WITH amounts AS (
    SELECT frozen_on, lower(case_no) AS case_key, coalesce(sum(amount_orig), 0) AS amount
    FROM order_list WHERE frozen_on IS NOT NULL AND case_no IS NOT NULL GROUP BY ALL
),
freezes AS (
    SELECT frozen_on, lag(frozen_on) OVER (ORDER BY frozen_on) AS previous_frozen_on
    FROM (SELECT DISTINCT frozen_on FROM amounts) QUALIFY previous_frozen_on IS NOT NULL
),
earlier AS (
    SELECT freezes.*, case_key, amount AS amount_before
    FROM freezes JOIN amounts ON amounts.frozen_on = previous_frozen_on
),
later AS (SELECT freezes.*, case_key, amount AS amount_after FROM freezes JOIN amounts USING (frozen_on))
SELECT frozen_on, case_key, previous_frozen_on,
       CASE WHEN amount_before IS NULL THEN 'new' WHEN amount_after IS NULL THEN 'gone'
            ELSE 'changed' END AS change_kind,
       amount_before, amount_after
FROM earlier FULL JOIN later USING (frozen_on, previous_frozen_on, case_key)
WHERE amount_before IS DISTINCT FROM amount_after
