WITH folders AS (
    SELECT folder, is_run, count(DISTINCT file_path) AS file_count,
        count(*) FILTER (is_data) AS data_rows, count(*) FILTER (NOT is_data) AS other_rows
    FROM {{export_rows}}
    GROUP BY ALL
), ranked AS (
    SELECT *, count(*) FILTER (is_run AND data_rows > 0) OVER (ORDER BY folder DESC) AS finished
    FROM folders
)
SELECT folder, file_count, data_rows, other_rows,
    CASE
        WHEN NOT is_run THEN 'ignore'
        WHEN data_rows > 0 AND finished <= 3 THEN 'keep'
        WHEN finished = 0 THEN 'wait'
        ELSE 'expire'
    END AS action
FROM ranked
