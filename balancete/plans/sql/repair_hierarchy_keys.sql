-- Entries outside the hierarchy, with the keys that their cost centre and account allow.
WITH offered AS (
    SELECT cd_centro_custo_dre AS c, cd_conta_contabil_dre AS a, count(DISTINCT sk_hierarquia_dre) AS n, min(sk_hierarquia_dre) AS k
    FROM dre_hierarchy GROUP BY 1, 2
)
SELECT l.entry_id, l.sk_hierarquia_dre AS old_key, coalesce(o.n, 0) AS candidates, CASE WHEN o.n = 1 THEN o.k END AS new_key
FROM ledger_book l LEFT JOIN offered o ON o.c = l.cod_centro_custo AND o.a = l.cod_conta_contabil_pn
WHERE NOT EXISTS (SELECT 1 FROM dre_hierarchy h WHERE h.cd_conta_contabil_dre = l.cod_conta_contabil_pn AND h.sk_hierarquia_dre = l.sk_hierarquia_dre)
