-- Requests lacking a cost centre, account or key.
SELECT request_id,
       (cod_centro_custo IS NULL OR cod_centro_custo = 'Selecione'
        OR cod_conta_contabil_pn IS NULL OR cod_conta_contabil_pn = 'Selecione'
        OR sk_hierarquia_dre IS NULL) AS incomplete
FROM entry_requests
