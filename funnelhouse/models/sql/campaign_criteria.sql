WITH offers AS (
    SELECT unnest(['related', 'first', 'second', 'fourth']) AS criterion,
        unnest([related_id, own_id, own_id, own_id]) AS id_prospect,
        trim(unnest([scampanacreacionprospecto, scampanacreacionprospecto, srscampanaoriginal,
            campania]), ' ') AS offered,
        srefercampanaorigen, dh_visit_crea
    FROM typed_profiles
), usable AS (
    SELECT id_prospect, criterion,
        if(criterion = 'first' AND offered ILIKE '%referido%', srefercampanaorigen, offered)
            AS campaign,
        dh_visit_crea
    FROM offers
    WHERE id_prospect IS NOT NULL AND NOT regexp_matches(offered, '(?s)^SP.T[CS]')
        AND offered NOT IN
            ('', 'SP_PbkCalls', 'SP_RunScript', 'SP_AsignMkt', 'SP_AsignManager', 'SP_AsignOthers')
        AND NOT (criterion = 'second' AND offered ILIKE '%referido%')
)
SELECT *
FROM usable
QUALIFY 1 = row_number() OVER (
    PARTITION BY id_prospect, criterion
    ORDER BY if(criterion = 'fourth', dh_visit_crea, NULL) DESC NULLS FIRST,
        dh_visit_crea NULLS LAST, campaign NULLS LAST)
