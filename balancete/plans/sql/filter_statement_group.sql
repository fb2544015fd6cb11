-- Hierarchy rows of group 'DRG', exact match.
SELECT source_pos, sk_hierarquia_dre, cd_conta_contabil_dre, cd_centro_custo_dre,
       sg_grupo_principal_dre, id_nivel_dre, id_ordem_prm, ds_grupo_nivel_dre
FROM dre_hierarchy
WHERE sg_grupo_principal_dre = 'DRG'
