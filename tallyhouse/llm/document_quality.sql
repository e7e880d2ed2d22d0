WITH split AS (
    SELECT doc_id,
           coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, list(word) OVER ahead AS run
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), repeated AS (
    SELECT doc_id, place FROM windows
    WHERE len(run) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM repeated, range(8) AS steps(step)
    GROUP BY doc_id
), kinds AS (
    SELECT doc_id,
           count_if(lower(word) IN string_split(
               'the of and to a in is that it for was on with as be by at this are from have not '
               'der die das und in den von zu mit ist des dem nicht ein eine einen auf für als sich im auch '
               'le la les de des du et un une en est que qui dans pour pas sur par au avec ce il '
               'el la los las de del y que en un una es por con para se no al su como lo más', ' '
           )) AS n_stop_words,
           count_if(regexp_matches(word, '\p{L}')) AS n_letter_words,
           count_if(regexp_full_match(word, '\p{Lu}{2}\P{Ll}*')) AS n_shouted_words
    FROM placed
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered.n_repeat_words, 0) AS n_repeat_words,
       n_words < 20 OR 100 * coalesce(covered.n_repeat_words, 0) > 30 * n_words AS base_failed,
       NOT base_failed
           AND word_chars BETWEEN 3 * n_words AND 10 * n_words
           AND 10 * n_symbols <= n_words
           AND 100 * n_stop_words >= 4 * n_words
           AND 10 * n_letter_words >= 8 * n_words
           AND 2 * n_shouted_words <= n_words
           AND 10 * n_dup_lines <= 3 * len(lines)
           AND 10 * len([1 FOR line IN lines IF regexp_matches(line, '^[\s\v]*[-*•‣◦][\s\v]')]) <= 9 * len(lines)
           AND 10 * len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\s\v]*$')]) <= 3 * len(lines)
           AS kept
FROM split LEFT JOIN covered USING (doc_id) LEFT JOIN kinds USING (doc_id)
