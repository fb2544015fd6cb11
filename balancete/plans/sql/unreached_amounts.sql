-- Saved money that never reaches the income statement, by reason.
WITH saved AS (SELECT * FROM ledger_book WHERE status = 'committed'),
reasons AS (
    SELECT s.saldo,
           CASE
             WHEN s.cod_conta_contabil_pn IS NULL OR s.sk_hierarquia_dre IS NULL THEN 'null_key'
             WHEN NOT EXISTS (SELECT 1 FROM dre_hierarchy h WHERE h.cd_conta_contabil_dre = s.cod_conta_contabil_pn
                                AND h.sk_hierarquia_dre = s.sk_hierarquia_dre) THEN 'no_hierarchy_row'
             WHEN NOT EXISTS (SELECT 1 FROM dre_hierarchy h WHERE h.cd_conta_contabil_dre = s.cod_conta_contabil_pn
                                AND h.sk_hierarquia_dre = s.sk_hierarquia_dre AND h.sg_grupo_principal_dre = 'DRG'
                                AND h.ds_grupo_nivel_dre IS NOT NULL AND h.id_ordem_prm IS NOT NULL) THEN 'outside_statement'
           END AS reason
    FROM saved s
)
SELECT reason, CAST(count(*) AS BIGINT) AS entries, CAST(coalesce(sum(saldo), 0) AS DECIMAL(38, 2)) AS amount
FROM reasons WHERE reason IS NOT NULL GROUP BY reason
