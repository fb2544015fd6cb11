-- Requests repeating the same session's previous request within 60 seconds.
WITH ordered AS (
    SELECT *,
           lag(request_id) OVER w AS previous_request_id,
           lag(submitted_at) OVER w AS prev_at,
           lag(form) OVER w AS p_form, lag(data) OVER w AS p_data,
           lag(cod_centro_custo) OVER w AS p_cc, lag(cod_conta_contabil_pn) OVER w AS p_acc,
           lag(sk_hierarquia_dre) OVER w AS p_key, lag(saldo) OVER w AS p_saldo
    FROM entry_requests
    WINDOW w AS (PARTITION BY session_id ORDER BY submitted_at, request_id)
)
SELECT request_id, previous_request_id,
       CAST((epoch_us(submitted_at) - epoch_us(prev_at)) / 1000000.0 AS DOUBLE) AS seconds_apart
FROM ordered
WHERE previous_request_id IS NOT NULL
  AND form IS NOT DISTINCT FROM p_form AND data IS NOT DISTINCT FROM p_data
  AND cod_centro_custo IS NOT DISTINCT FROM p_cc AND cod_conta_contabil_pn IS NOT DISTINCT FROM p_acc
  AND sk_hierarquia_dre IS NOT DISTINCT FROM p_key AND saldo IS NOT DISTINCT FROM p_saldo
  AND epoch_us(submitted_at) - epoch_us(prev_at) <= 60000000
