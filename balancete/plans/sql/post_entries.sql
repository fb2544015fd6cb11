-- Statement-form requests staged and saved together with everything already staged.
WITH valid AS (
    SELECT q.* FROM entry_requests q
    WHERE q.form = 'statement'
      AND q.cod_centro_custo IS NOT NULL AND q.cod_centro_custo <> 'Selecione'
      AND q.cod_conta_contabil_pn IS NOT NULL AND q.cod_conta_contabil_pn <> 'Selecione'
      AND q.sk_hierarquia_dre IS NOT NULL
      AND EXISTS (SELECT 1 FROM dre_hierarchy h
                  WHERE h.cd_centro_custo_dre = q.cod_centro_custo
                    AND h.cd_conta_contabil_dre = q.cod_conta_contabil_pn
                    AND h.sk_hierarquia_dre = q.sk_hierarquia_dre)
),
first_label AS (
    SELECT cd_conta_contabil_dre AS a, sk_hierarquia_dre AS k,
           arg_min_null(ds_grupo_nivel_dre, source_pos) AS label
    FROM dre_hierarchy GROUP BY 1, 2
),
start AS (SELECT coalesce(max(entry_id) + 1, 0) AS s FROM ledger_book)
SELECT entry_id, CASE WHEN status = 'pending' THEN 'committed' ELSE status END AS status, data,
       sk_hierarquia_dre, cod_conta_contabil_pn, desc_conta_contabil_pn, cod_centro_custo, saldo, created_at
FROM ledger_book
UNION ALL
SELECT CAST((SELECT s FROM start) + row_number() OVER (ORDER BY v.submitted_at, v.request_id) - 1 AS BIGINT),
       'committed', v.data, v.sk_hierarquia_dre, v.cod_conta_contabil_pn, f.label, v.cod_centro_custo,
       CAST(v.saldo AS DECIMAL(18, 2)), v.submitted_at
FROM valid v
LEFT JOIN first_label f ON f.a = v.cod_conta_contabil_pn AND f.k = v.sk_hierarquia_dre
