-- Requests and amounts per form and outcome.
WITH classified AS (
    SELECT q.form, q.saldo,
           CASE
             WHEN q.cod_centro_custo IS NULL OR q.cod_centro_custo = 'Selecione'
               OR q.cod_conta_contabil_pn IS NULL OR q.cod_conta_contabil_pn = 'Selecione'
               OR q.sk_hierarquia_dre IS NULL THEN 'incomplete'
             WHEN EXISTS (SELECT 1 FROM dre_hierarchy h
                          WHERE h.cd_centro_custo_dre = q.cod_centro_custo
                            AND h.cd_conta_contabil_dre = q.cod_conta_contabil_pn
                            AND h.sk_hierarquia_dre = q.sk_hierarquia_dre) THEN 'accepted'
             ELSE 'not_in_hierarchy'
           END AS outcome
    FROM entry_requests q
)
SELECT form, outcome, CAST(count(*) AS BIGINT) AS requests,
       CAST(coalesce(sum(CAST(saldo AS DECIMAL(18, 2))), 0) AS DECIMAL(38, 2)) AS amount
FROM classified GROUP BY 1, 2
