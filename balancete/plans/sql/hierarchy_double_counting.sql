-- (line, account, key) named by two or more hierarchy rows.
SELECT ds_grupo_nivel_dre AS line_label, id_ordem_prm AS line_order, id_nivel_dre AS level,
       cd_conta_contabil_dre AS account_code, sk_hierarquia_dre AS hierarchy_key,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT cd_centro_custo_dre) AS BIGINT) AS cost_centers
FROM dre_hierarchy
GROUP BY 1, 2, 3, 4, 5
HAVING count(*) >= 2
