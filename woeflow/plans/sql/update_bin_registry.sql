WITH last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY var_name ORDER BY edited_at DESC, edit_id DESC) AS r
    FROM bin_edits)
  WHERE r = 1 AND decision = 1),
num AS (SELECT var_name, edit_id, list_sort(list_distinct(coalesce(cutoffs, []))) AS e
        FROM last WHERE var_type = 'NUM')
SELECT var_name, CAST(edit_id AS BIGINT) AS edit_id, CAST(i + 1 AS INTEGER) AS clus_num,
       CASE WHEN i = 0 THEN CAST('-inf' AS DOUBLE) ELSE e[i] END AS lbound,
       CASE WHEN i = len(e) THEN CAST('inf' AS DOUBLE) ELSE e[i + 1] END AS ubound,
       CAST(NULL AS VARCHAR) AS category
FROM (SELECT var_name, edit_id, e, unnest(range(0, len(e) + 1)) AS i FROM num)
UNION ALL
SELECT var_name, CAST(edit_id AS BIGINT), CAST(g.cluster AS INTEGER), CAST(NULL AS DOUBLE),
       CAST(NULL AS DOUBLE), g.category
FROM (SELECT var_name, edit_id, unnest(groups) AS g FROM last WHERE var_type = 'CAT')
