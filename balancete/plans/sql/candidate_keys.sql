-- Keys the form offers for each chosen (cost centre, account) pair.
SELECT DISTINCT p.cod_centro_custo AS cost_center, p.cod_conta_contabil_pn AS account_code,
       h.sk_hierarquia_dre AS hierarchy_key
FROM (SELECT DISTINCT cod_centro_custo, cod_conta_contabil_pn FROM entry_requests
      WHERE cod_centro_custo IS NOT NULL AND cod_centro_custo <> 'Selecione'
        AND cod_conta_contabil_pn IS NOT NULL AND cod_conta_contabil_pn <> 'Selecione') p
JOIN dre_hierarchy h ON h.cd_centro_custo_dre = p.cod_centro_custo AND h.cd_conta_contabil_dre = p.cod_conta_contabil_pn
WHERE h.sk_hierarquia_dre IS NOT NULL
