WITH periods AS (
    SELECT kind, if(kind = 'acd', id_acd::VARCHAR, name) AS master_key, dt_start, dt_end
    FROM (SELECT DISTINCT * FROM routing_masters)
    WHERE dt_start <= dt_end
), stretches AS (
    SELECT *, lead(first_day) OVER (PARTITION BY kind, master_key ORDER BY first_day) - 1
        AS last_day
    FROM (SELECT DISTINCT kind, master_key, unnest([dt_start, dt_end + 1]) AS first_day
        FROM periods)
    QUALIFY last_day IS NOT NULL
), judged AS (
    SELECT *, (SELECT CASE count(*) WHEN 0 THEN 'gap' WHEN 1 THEN 'fine' ELSE 'overlap' END
        FROM periods p WHERE p.kind = s.kind AND p.master_key = s.master_key
            AND first_day BETWEEN dt_start AND dt_end) AS problem
    FROM stretches s
), runs AS (
    SELECT kind, master_key, min(first_day) AS first_day, max(last_day) AS last_day, problem
    FROM (
        SELECT *, row_number() OVER (PARTITION BY kind, master_key ORDER BY first_day)
            - row_number() OVER (PARTITION BY kind, master_key, problem ORDER BY first_day) AS run
        FROM judged
    )
    WHERE problem <> 'fine'
    GROUP BY kind, master_key, problem, run
), keyed_calls AS (
    SELECT unnest(['acd', 'origin']) AS kind,
        unnest([idnumacd::VARCHAR, upper(trim(desorigen, ' '))]) AS master_key, day
    FROM routed_calls
)
SELECT *, (SELECT count(*) FROM keyed_calls c WHERE c.kind = r.kind
    AND c.master_key = r.master_key AND day BETWEEN first_day AND last_day) AS calls
FROM runs r
