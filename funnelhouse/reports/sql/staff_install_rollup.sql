WITH RECURSIVE links AS (
    SELECT DISTINCT nullif(upper(trim(matricula, ' ')), '') AS employee,
        nullif(upper(trim(usr_matricula_responsable, ' ')), '') AS manager
    FROM staff_users
), chains (user_code, member, chain) AS (
    SELECT DISTINCT code, code, [code]
    FROM (SELECT unnest([employee, manager]) AS code FROM links)
    WHERE code IS NOT NULL
    UNION ALL
    SELECT user_code, employee, list_append(chain, employee)
    FROM chains
    JOIN links ON manager = member AND NOT list_contains(chain, employee)
), members AS (
    SELECT user_code, member, min(len(chain)) - 1 AS steps FROM chains GROUP BY ALL
)
SELECT user_code, count(DISTINCT member) AS team_size, max(steps)::INTEGER AS levels,
    count(id_prospect) FILTER (member = user_code) AS own_prospects,
    count(id_prospect) AS team_prospects,
    count(*) FILTER (prospect_status = 'INSTALLED') AS team_installed
FROM members
LEFT JOIN prospect_current_state ON upper(trim(assigned_user, ' ')) = member
GROUP BY user_code
