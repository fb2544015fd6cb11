-- The hierarchy under working column names.
SELECT source_pos, sk_hierarquia_dre AS hierarchy_key, cd_conta_contabil_dre AS account_code,
       cd_centro_custo_dre AS cost_center, sg_grupo_principal_dre AS statement_group,
       id_nivel_dre AS level, id_ordem_prm AS line_order, ds_grupo_nivel_dre AS line_label
FROM dre_hierarchy
