"""Declared schemas of the raw sources. `proctime` is the load timestamp in every table."""

FEEDS = (
    "created",
    "booked",
    "assigned",
    "updated",
    "offer_sent",
    "installed",
    "closed",
)
CAMPAIGN_LISTS = ("calls", "dialer", "desks")

EVENTS = "opportunity_events"
# Per-feed tables that can replace `EVENTS`. Each may omit `feed` and the other feeds' columns.
FEED_SOURCES = {feed: f"{feed}_events" for feed in FEEDS}

# Append-only sources, like the events.
LEAD_SOURCES = ("inbound_calls", "outbound_calls", "dialer_contacts", "web_forms")
CAMPAIGN_SOURCES = ("contact_profiles", "prospect_campaigns")

# Sources delivered as full snapshots.
LEAD_MASTERS = ("acd_master", "origin_master", "campaign_lists")
MASTERS = (*LEAD_MASTERS, "call_agents")

SOURCE_SCHEMAS = {
    # The seven lifecycle feeds in one table. Timestamps are in UTC.
    "opportunity_events": """
        event_id bigint, feed string, opportunity_id string, opportunity_number string,
        number_integration_id string, unique_intender_id string, status_name string,
        creation_datetime timestamp_ntz, event_datetime timestamp_ntz, ownership string,
        ownership_channel string, ownership_subchannel string, segment string,
        segment_subtype string, zip_code string, integrations string, property_data string,
        lead_generation_datetime timestamp_ntz, campaign_standard string, acd_description string,
        booker_user string, visit_appointment_date timestamp_ntz,
        end_construction_date timestamp_ntz, asssigned_user string, allocator_user string,
        installation_code string, installation_date timestamp_ntz, change_reason string,
        proctime string
    """,
    # The four lead source schemas. Timestamps are in local time.
    "inbound_calls": """
        id_easycode bigint, idprospecto bigint, idnumacd bigint, bi_campana string,
        fentradacampana timestamp_ntz, origeninternet string, desorigen string,
        tfncontacto1 string, tfncontacto2 string, tfnpantalla string, momento timestamp_ntz,
        proctime string
    """,
    "outbound_calls": """
        id_easycode bigint, bi_campana string, ct_visita timestamp_ntz, ct_origen string,
        ct_grupoacd string, ct_tfno_contacto1 string, ct_tfno_contacto2 string,
        horaprimerallamada timestamp_ntz, moment timestamp_ntz, proctime string
    """,
    "dialer_contacts": """
        perfildirectorio bigint, idprospecto bigint, idnumacd bigint,
        scampanacreacionprospecto string, campania string, fentradacampana timestamp_ntz,
        origeninternet string, desorigen string, tfncontacto1 string, tfncontacto2 string,
        tfnpantalla string, ultimoresult string, tr_num_900 string, proctime string
    """,
    "web_forms": """
        perfildirectorio decimal(38,0), descrct string, fentradacampana timestamp_ntz,
        origeninternet string, tfnpantalla_e string, proctime string
    """,
    # Call centre data on each prospect's campaigns.
    "contact_profiles": """
        sidprospecto string, srelacionadaprospectid string, scampanacreacionprospecto string,
        srscampanaoriginal string, srefercampanaorigen string, campania string,
        dfechacreavisita string, proctime string
    """,
    "prospect_campaigns": "id_prospecto bigint, campana_crea_real string, proctime string",
    # Manually maintained master tables and lists.
    "acd_master": """
        idacd string, desacd string, nombre string, medio string, medio_cdm string,
        clasificacion_submedio string, canal string, canal_cdm string, empresa string,
        ds_tipologia_campana string, tlf string, fecha_inicio timestamp_ntz,
        fecha_fin timestamp_ntz, proctime string
    """,
    "origin_master": """
        origen string, medio string, medio_cdm string, clasificacion_submedio string,
        canal string, canal_cdm string, compania string, ds_tipologia_campana string,
        fecha_inicio timestamp_ntz, fecha_fin timestamp_ntz, proctime string
    """,
    "campaign_lists": """
        list_name string, campana string, in_scope int, linea_de_negocio string,
        fecha_inicio timestamp_ntz, fecha_fin timestamp_ntz, campana_altitude string,
        proctime string
    """,
    "call_agents": "matricula string, campania_actual string, ln string, proctime string",
    "staff_users": "matricula string, usr_matricula_responsable string, proctime string",
}

# Sources used only by individual jobs. They are not needed to load or validate the warehouse.
OPTIONAL_SCHEMAS = {
    "prospect_phones": "id_prospecto bigint, telefono string, proctime string",
    "closing_reason_reviews": """
        change_reason string, theme string, reviewed_at timestamp_ntz, proctime string
    """,
}

ALL_SCHEMAS = SOURCE_SCHEMAS | OPTIONAL_SCHEMAS
