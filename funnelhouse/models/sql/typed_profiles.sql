-- Call-centre profiles with their ids and visit time read.
SELECT *,
    CASE WHEN regexp_full_match(sidprospecto, '[0-9eE.+ -]+')
        THEN try_cast(try_cast(sidprospecto AS DECIMAL(38, 0)) AS BIGINT) END AS own_id,
    CASE WHEN regexp_full_match(srelacionadaprospectid, '[0-9eE.+ -]+')
        THEN try_cast(try_cast(srelacionadaprospectid AS DECIMAL(38, 0)) AS BIGINT)
    END AS related_id,
    CASE WHEN regexp_full_match(dfechacreavisita, ' *\d{4}-\d\d-\d\d([ T][0-9:.]+)? *')
        THEN try_cast(dfechacreavisita AS TIMESTAMP) END AS dh_visit_crea
FROM contact_profiles
