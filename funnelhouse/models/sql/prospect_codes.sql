-- The current state with the contact code read as a number.
SELECT *,
    CASE WHEN regexp_full_match(id_easy_code, '[0-9eE.+ -]+')
        THEN try_cast(try_cast(id_easy_code AS DECIMAL(38, 0)) AS BIGINT) END AS code
FROM prospect_current_state
