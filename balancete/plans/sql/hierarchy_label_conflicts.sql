-- Order numbers shared by several (label, level) pairs.
SELECT id_ordem_prm AS line_order, CAST(count(*) AS BIGINT) AS variants
FROM (SELECT DISTINCT id_ordem_prm, ds_grupo_nivel_dre, id_nivel_dre FROM dre_hierarchy)
GROUP BY 1
HAVING count(*) >= 2
