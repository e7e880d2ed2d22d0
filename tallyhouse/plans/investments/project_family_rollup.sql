WITH RECURSIVE parents AS (
    SELECT child.project_sk, nullif(min(main.project_sk), child.project_sk) AS parent_sk
    FROM projects child LEFT JOIN projects main ON lower(main.project_no) = lower(child.main_project_no)
    GROUP BY child.project_sk
),
lineages AS (
    SELECT project_sk, [project_sk] AS lineage FROM parents WHERE parent_sk IS NULL
    UNION ALL
    SELECT parents.project_sk, list_append(lineage, parents.project_sk)
    FROM parents JOIN lineages ON parent_sk = lineages.project_sk
),
own AS (SELECT project_sk, sum(actual) AS own_actual FROM postings GROUP BY project_sk),
families AS (
    SELECT head AS project_sk, sum(own_actual) AS family_actual
    FROM (SELECT unnest(lineage) AS head, own_actual FROM lineages JOIN own USING (project_sk))
    GROUP BY head
)
SELECT project_sk, lineage[1] AS root_sk, (len(lineage) - 1)::INT AS depth, own_actual, family_actual
FROM projects
LEFT JOIN lineages USING (project_sk)
LEFT JOIN own USING (project_sk)
LEFT JOIN families USING (project_sk)
