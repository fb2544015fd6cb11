-- One status row for the statement at depth 1.
SELECT CASE
         WHEN NOT EXISTS (SELECT 1 FROM dre_hierarchy)
           OR NOT EXISTS (SELECT 1 FROM ledger_book WHERE status = 'committed'
                            AND cod_conta_contabil_pn IS NOT NULL AND sk_hierarquia_dre IS NOT NULL)
           THEN 'no_input'
         WHEN NOT EXISTS (SELECT 1 FROM dre_hierarchy WHERE sg_grupo_principal_dre = 'DRG' AND id_nivel_dre <= 1
                            AND ds_grupo_nivel_dre IS NOT NULL AND id_ordem_prm IS NOT NULL)
           THEN 'no_lines'
         ELSE 'ok'
       END AS status
