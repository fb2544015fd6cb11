-- The ledger and the valid requests as pending rows, by column name.
WITH valid AS (
    SELECT q.* FROM entry_requests q
    WHERE q.cod_centro_custo IS NOT NULL AND q.cod_centro_custo <> 'Selecione'
      AND q.cod_conta_contabil_pn IS NOT NULL AND q.cod_conta_contabil_pn <> 'Selecione'
      AND q.sk_hierarquia_dre IS NOT NULL
      AND EXISTS (SELECT 1 FROM dre_hierarchy h
                  WHERE h.cd_centro_custo_dre = q.cod_centro_custo
                    AND h.cd_conta_contabil_dre = q.cod_conta_contabil_pn
                    AND h.sk_hierarquia_dre = q.sk_hierarquia_dre)
)
SELECT entry_id, status, data, sk_hierarquia_dre, cod_conta_contabil_pn, desc_conta_contabil_pn,
       cod_centro_custo, saldo, created_at, CAST(NULL AS BIGINT) AS request_id
FROM ledger_book
UNION ALL
SELECT CAST(NULL AS BIGINT), 'pending', data, sk_hierarquia_dre, cod_conta_contabil_pn, CAST(NULL AS VARCHAR),
       cod_centro_custo, CAST(saldo AS DECIMAL(18, 2)), submitted_at, request_id
FROM valid
