-- Each request's description: the first hierarchy label for its account and key, '' when none.
WITH first_label AS (
    SELECT cd_conta_contabil_dre AS a, sk_hierarquia_dre AS k,
           arg_min_null(ds_grupo_nivel_dre, source_pos) AS label
    FROM dre_hierarchy GROUP BY 1, 2
)
SELECT q.request_id, CASE WHEN f.a IS NULL THEN '' ELSE f.label END AS account_desc
FROM entry_requests q
LEFT JOIN first_label f ON f.a = q.cod_conta_contabil_pn AND f.k = q.sk_hierarquia_dre
WHERE q.cod_conta_contabil_pn IS NOT NULL AND q.cod_conta_contabil_pn <> 'Selecione'
  AND q.sk_hierarquia_dre IS NOT NULL
