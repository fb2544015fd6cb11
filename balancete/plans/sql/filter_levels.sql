-- Hierarchy rows at level 1.
SELECT source_pos, sk_hierarquia_dre, cd_conta_contabil_dre, cd_centro_custo_dre,
       sg_grupo_principal_dre, id_nivel_dre, id_ordem_prm, ds_grupo_nivel_dre
FROM dre_hierarchy
WHERE id_nivel_dre IN (1)
