-- Distinct cost centres of the hierarchy, sorted.
SELECT DISTINCT cd_centro_custo_dre AS cost_center
FROM dre_hierarchy WHERE cd_centro_custo_dre IS NOT NULL
ORDER BY cost_center
