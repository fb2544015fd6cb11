-- Every request accepted or rejected with its reason.
WITH classified AS (
    SELECT q.request_id,
           CASE
             WHEN q.cod_centro_custo IS NULL OR q.cod_centro_custo = 'Selecione'
               OR q.cod_conta_contabil_pn IS NULL OR q.cod_conta_contabil_pn = 'Selecione'
               OR q.sk_hierarquia_dre IS NULL THEN 'incomplete'
             WHEN NOT EXISTS (SELECT 1 FROM dre_hierarchy h
                              WHERE h.cd_centro_custo_dre = q.cod_centro_custo
                                AND h.cd_conta_contabil_dre = q.cod_conta_contabil_pn
                                AND h.sk_hierarquia_dre = q.sk_hierarquia_dre) THEN 'not_in_hierarchy'
           END AS reason
    FROM entry_requests q
)
SELECT request_id, reason IS NULL AS accepted, reason AS reject_reason FROM classified
