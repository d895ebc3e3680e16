"""Generate a small, deliberately dirty and skewed synthetic dataset for the tests.

Values have low cardinality, so ties, duplicates and key collisions are common. A third of the
events share one prospect, and a third of the leads and prospects share one contact code.
Timestamps cluster around DST transitions, replayed load dates and business rule boundaries.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal

from funnelhouse.sources.schemas import FEEDS
from tests.builders import (
    CAMPAIGN_LISTS,
    acd,
    parse_timestamp,
    make_contact_profile,
    make_origin,
)

_BASE_TIMESTAMPS = [
    "2023-12-22 02:30",
    "2024-03-10 02:30",
    "2024-03-31 01:00",
    "2024-06-23",
    "2024-10-01",
]
_BASE_TIMESTAMPS += ["2024-09-20 12:00", "2024-10-27 00:30", "2024-11-03 01:30"]
_OFFSETS = [
    timedelta(0),
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(minutes=30),
]
_OFFSETS += [
    timedelta(hours=1),
    timedelta(hours=48),
    timedelta(days=30),
    timedelta(days=-100),
]
_PROCESSING_TIMES = [
    "20231201000000",
    "20240310023000123",
    "20240701000000",
    "20240930235959",
]
_PROCESSING_TIMES += ["20241001000000", "20241231060000", "20241301000000", "0", None]
_CAMPAIGNS = ["Spring"] * 6 + [
    " spring ",
    "Autumn",
    "SP_RunScript",
    "SP_RcvAbandoned",
    "",
    None,
]
_CAMPAIGNS += ["SPxTC1", "SP_Referido", "SP_AsignMkt"]
_ORIGINS = ["WEB", "WEB", " web ", "SHOP", "CAIXA", "", " ", None]
_USERS = ["ana", "ANA ", "bo", "cy", "di", "tlvanu", "TLVCKO", "CENRBE", "", None]
_CENTERS = ["89", "89", "892", "895", "101", 101, "102", "78", "", None]
_REASONS = [
    "Precio alto: cuota",
    " precio alto",
    "Merged Due to Opp",
    "due to opp",
    "Duplicado",
]
_REASONS += ["Instalada", ": sin motivo", "", None]


class _RandomDataGenerator(random.Random):
    def time(self):
        return self.maybe(
            parse_timestamp(self.choice(_BASE_TIMESTAMPS)) + self.choice(_OFFSETS)
        )

    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def hot(self, max_key):
        return 1 if self.random() < 1 / 3 else self.randint(0, max_key)

    def id_text(self, number):
        dirty_values = [
            f" {number} ",
            f"00{number}",
            f"{number}.4",
            f"{number}0E-1",
            f"{number}\t",
            "N/D",
        ]
        return self.maybe(self.choice([str(number)] * 8 + dirty_values))

    def phone(self):
        dirty_values = ["000000000", "999-000 000 001", "999", "OCULTO", None]
        return self.choice([f"+999 {self.randint(2, 260):09d}"] * 3 + dirty_values)

    def document(self, text):
        return self.choice([text] * 12 + [text[:-2], text + "x", "{}", "[]", " ", None])

    def rows(self, count, row_factory):
        records = [
            {"proctime": self.choice(_PROCESSING_TIMES), **row_factory(n)}
            for n in range(count)
        ]
        return records + self.choices(records, k=count // 10)


def _generate_event(rng, event_id):
    feed = rng.choice(
        [*FEEDS, "created", "created", "updated", "updated", "unheard of"]
    )
    prospect_id, event_time = rng.hot(130), rng.time()
    ownership = {"ownerUserId": rng.choice(_USERS), "costCenter": rng.choice(_CENTERS)}
    on_time = event_time and rng.random() < 0.8
    return {
        "event_id": event_id,
        "feed": feed,
        "opportunity_id": f"technical {event_id}",
        "opportunity_number": rng.maybe(
            f"OP-{rng.choice([prospect_id] * 3 + [rng.hot(150)])}"
        ),
        "number_integration_id": rng.id_text(prospect_id),
        "unique_intender_id": rng.choice([f"person {rng.hot(20)}"] * 5 + [" ", None]),
        "status_name": rng.maybe(f"{feed} {event_id}"),
        "creation_datetime": rng.time(),
        "event_datetime": event_time,
        "ownership": rng.document(json.dumps(ownership)),
        "ownership_channel": rng.maybe("Shop"),
        "segment": rng.choice([feed, "", None]),
        "segment_subtype": rng.choice(["Piso", "Piso", "una comunidad", None]),
        "zip_code": rng.choice([str(event_id), None]),
        "integrations": rng.document(make_contact_profile(rng.id_text(rng.hot(60)))),
        "property_data": rng.document(
            '{"existingAlarm": {"currentAlarmSystem": "Vig\\u00eda"}}'
        ),
        "lead_generation_datetime": rng.choice(
            [rng.time()] * 8 + [parse_timestamp("2016-12-31"), None]
        ),
        "campaign_standard": rng.choice(_ORIGINS),
        "acd_description": rng.choice(
            ["restd 1"] * 5 + ["RESTD 2", " RESTD 1", "RESTD 4", None]
        ),
        "booker_user": rng.choice(_USERS),
        "visit_appointment_date": rng.choice(
            [rng.time(), parse_timestamp("1980-12-31 23:30")]
        ),
        "end_construction_date": rng.choice(
            [rng.time(), parse_timestamp("1970-01-01"), None]
        ),
        "installation_date": rng.time(),
        "change_reason": rng.choice(_REASONS),
        "proctime": (
            f"{event_time:%Y%m%d%H%M%S}"
            if on_time
            else rng.choice(_PROCESSING_TIMES[4:])
        ),
    }


def _generate_routed_contact(rng):
    return {
        "idprospecto": rng.maybe(rng.hot(130)),
        "idnumacd": rng.maybe(rng.choice([0, 1, 1, 1, 2, 2, 3, 4, 10, 26, 77])),
        "fentradacampana": rng.time(),
        "origeninternet": rng.choice(_ORIGINS),
        "desorigen": rng.choice(_ORIGINS),
        **{
            column: rng.phone()
            for column in ("tfncontacto1", "tfncontacto2", "tfnpantalla")
        },
    }


def _generate_lead_sources(rng):
    def generate_contact_code():
        return rng.maybe(rng.hot(90))

    def generate_inbound_call(_):
        campaign = rng.choice(_CAMPAIGNS)
        return {
            "id_easycode": generate_contact_code(),
            "bi_campana": campaign,
            **_generate_routed_contact(rng),
        }

    def generate_outbound_call(_):
        return {
            "id_easycode": generate_contact_code(),
            "bi_campana": rng.choice(_CAMPAIGNS),
            "ct_visita": rng.time(),
            "ct_origen": rng.choice(_ORIGINS),
            "ct_grupoacd": rng.choice(
                [" restd 1", "RESTD 2", "RESTD 3", "RESTD 0", "1", None]
            ),
            "ct_tfno_contacto1": rng.phone(),
            "moment": rng.time(),
        }

    def generate_dialer_contact(_):
        return {
            "perfildirectorio": generate_contact_code(),
            "scampanacreacionprospecto": rng.choice(_CAMPAIGNS),
            "campania": rng.choice([*_CAMPAIGNS, "SP_RcvAbandoned", "SP_RcvAbandoned"]),
            "tr_num_900": rng.choice(["900", "901", "X", None]),
            **_generate_routed_contact(rng),
        }

    def generate_web_form(_):
        suffix = rng.choice([0, 4_999_999_999_999, 5_000_000_000_000, 10**36])
        return {
            "perfildirectorio": rng.maybe(Decimal(rng.hot(90) * 10**13 + suffix)),
            "descrct": rng.choice(_CAMPAIGNS),
            "fentradacampana": rng.time(),
            "origeninternet": rng.choice(_ORIGINS),
            "tfnpantalla_e": rng.phone(),
        }

    return {
        "inbound_calls": rng.rows(250, generate_inbound_call),
        "outbound_calls": rng.rows(80, generate_outbound_call),
        "dialer_contacts": rng.rows(250, generate_dialer_contact),
        "web_forms": rng.rows(80, generate_web_form),
    }


_MASTERS = {
    "acd_master": [
        acd(0, "zero"),
        acd(1, "tv", end="2024-03-10", tlf="900"),
        acd(1, "radio", start="2024-03-10 18:00", tlf="900", empresa=None),
        acd(1, "social", start="2024-03-31"),
        acd(1, "social", start="2024-03-31"),
        acd(2, "press", end="2024-06-22", desacd="66188", tlf="901"),
        acd(2, "press", start="2024-06-24", end=None, tlf="x"),
        acd(3, "mail", medio="SEGUN ORIGEN"),
        acd(3, "mail", canal="SEGUN ORIGEN", start="2024-10-01"),
        acd(4, "RELLAMADA", end="2024-06-01"),
        acd(4, "Rellamada", start="2024-06-02", desacd=" offline te"),
        acd(4, "backwards", start="2025-01-01", end="2023-01-01"),
        acd(10, "billboard"),
        acd(26, "never counted"),
        acd("abc", "unreadable"),
    ],
    "origin_master": [
        make_origin(" Web ", "search"),
        make_origin("web", "search"),
        make_origin("WEB", "banner", start="2024-09-20", end="2024-10-27"),
        make_origin("shop", "street", end=None),
        make_origin("shop", "no channel", canal=None),
        make_origin("", "nameless"),
    ],
    "campaign_lists": [
        *CAMPAIGN_LISTS,
        *(
            {"list_name": "calls", "campana": name, "in_scope": 1}
            for name in ["Autumn"] * 2
        ),
        {"list_name": "calls", "campana": "SP_RunScript", "in_scope": 1},
        {"list_name": "calls", "campana": "", "in_scope": 0},
        {**CAMPAIGN_LISTS[1], "campana": "Autumn", "fecha_fin": None},
        {**CAMPAIGN_LISTS[1], "campana": "SP_AsignMkt"},
        {"list_name": "desks", "campana": "north", "campana_altitude": None},
        {"list_name": "desks", "campana": "north", "campana_altitude": "Winter"},
        {"list_name": "desks", "campana": "south", "campana_altitude": "Summer"},
    ],
}

# The next master data snapshot, with deleted, updated and inserted rows.
NEXT_MASTERS = {
    "acd_master": [
        acd(1, "cinema", end="2024-03-10"),
        *_MASTERS["acd_master"][3:],
        acd(77, "new"),
    ],
    "origin_master": [make_origin("shop", "street"), *_MASTERS["origin_master"][2:]],
    "campaign_lists": _MASTERS["campaign_lists"][1:-1],
    "call_agents": [{"matricula": "bo", "campania_actual": "north", "ln": "1"}],
}


def generate_random_sources(seed=1):
    """Generate rows for every source table. The output is deterministic for a given seed."""
    rng = _RandomDataGenerator(seed)

    def generate_contact_profile(_):
        visit_created_at = rng.choice(
            ["2024-03-10", "2024-03-10T02:30:00", "2024-03-10 02:30:00.5"]
        )
        campaign_columns = (
            "scampanacreacionprospecto",
            "srscampanaoriginal",
            "srefercampanaorigen",
        )
        return {
            "sidprospecto": rng.id_text(rng.hot(130)),
            "srelacionadaprospectid": rng.id_text(rng.randint(0, 130)),
            "dfechacreavisita": rng.choice(
                [visit_created_at] * 3 + ["2024-02-30", "sin fecha", None]
            ),
            **{
                column: rng.choice(_CAMPAIGNS)
                for column in (*campaign_columns, "campania")
            },
        }

    def generate_prospect_campaign(_):
        prospect_id = rng.maybe(rng.hot(130))
        return {
            "id_prospecto": prospect_id,
            "campana_crea_real": rng.choice(_CAMPAIGNS),
        }

    def generate_prospect_phone(_):
        return {"id_prospecto": rng.maybe(rng.hot(130)), "telefono": rng.phone()}

    def generate_call_agent(_):
        desk = rng.choice(["north", "south", "east", None])
        line = rng.choice(["1", "1", "866"])
        return {
            "matricula": rng.choice(_USERS),
            "campania_actual": desk,
            "ln": rng.maybe(line),
        }

    def generate_staff_user(_):
        return {
            "matricula": rng.choice(_USERS),
            "usr_matricula_responsable": rng.choice(_USERS),
        }

    return {
        "opportunity_events": rng.rows(1200, lambda n: _generate_event(rng, n)),
        "contact_profiles": rng.rows(200, generate_contact_profile),
        "prospect_campaigns": rng.rows(80, generate_prospect_campaign),
        "call_agents": rng.rows(20, generate_call_agent),
        "staff_users": rng.rows(16, generate_staff_user),
        **_generate_lead_sources(rng),
        "prospect_phones": rng.rows(200, generate_prospect_phone),
        **_MASTERS,
    }
