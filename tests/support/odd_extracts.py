"""Small extracts of edge-case rows. All names, ids, diagnoses and malformed strings are synthetic.

They satisfy only the constraints that real extracts guarantee: required columns are non-null,
unique ids are unique, and rows that share a line id or a request code are exact duplicates.
"""

import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EXTRACTS = (
    "salesorderheader",
    "salesorderdetail",
    "salesorderversion",
    "salescustomer",
    "businessentity",
    "businessentityaddress",
    "address",
    "product",
    "specialofferproduct",
    "saleslookup",
    "afiliado",
    "atencion",
    "catalogo_salud",
)

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
TEXTS = ["", " ", "a", "A", "a ", " a", "é", "é", 'say "hi",\nbye', "Ｚ", "𝐙x"]
BIRTH_DATES = [
    *(
        "1980-01-15",
        "1980-01-16",
        " 2000-02-29 ",
        "2025-01-15",
        "2025-01-16",
        "0001-01-01",
    ),
    *(
        "1900-02-29",
        "0000-01-01",
        "1980-1-5",
        "1980",
        "15/01/1980",
        "1980-01-15\n",
        "",
        "  ",
    ),
    *("1980-01-15T10", " 1980-01-15", "١٩٨٠-01-15", "1582-10-10"),
]
NUMBERS = [
    *(
        "1",
        " 2 ",
        "+3",
        "-4",
        "007",
        "2147483648",
        "9223372036854775808",
        "1.250.000",
        "1.50",
    ),
    *("1e3", "+-1", "+", "٣", "3\n", "\t3", "", " ", "N/A"),
]
AMOUNTS = [
    Decimal(text)
    for text in ("0", "0.0001", "0.0333", "19.9950", "-7.0050", "98765432.1001")
]
DISCOUNTS = [
    Decimal(text) for text in ("0", "0", "0.0500", "0.3335", "0.9950", "1", "1.5000")
]
# Midnight doesn't exist in Santiago on 2022-09-11 and 2023-09-03, when daylight saving starts.
DAYS = [
    *(date(2022, 9, 11), date(2022, 10, 11), date(2022, 11, 11), date(2022, 12, 31)),
    *(
        date(2023, 1, 1),
        date(2023, 9, 3),
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 2, 29),
    ),
    *(date(2024, 6, 30), date(2024, 7, 1), date(2024, 9, 30), date(2024, 10, 1)),
]
OUTLIER_DAYS = [
    date(1900, 1, 1),
    date(1970, 1, 1),
    date(2020, 12, 31),
    date(2025, 12, 31),
    date(2026, 1, 1),
]
TIMES_OF_DAY = [
    timedelta(0),
    timedelta(0),
    timedelta(minutes=30),
    timedelta(days=1, microseconds=-1),
]
SECONDS_OF_DAY = [0, 1, 1800, 3600, 45296, 86399, 86399, 86400, -1, 2**62]


def ids(count: int) -> list[int]:
    """Return distinct ids, including zero, a negative id and two that collide as doubles."""
    return [-1, 2**53, 2**53 + 1, *range(count - 3)]


class EdgeCaseRowGenerator:
    """Samples rows from small value pools to produce colliding, duplicate and unmatched keys."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def one(self, values: Sequence) -> Callable:
        """Return a sampler that picks uniformly from `values`."""
        return lambda: self.random.choice(values)

    def maybe(self, values: Sequence, null_rate: float = 0.15) -> Callable:
        """Return a sampler over `values` that yields null with probability `null_rate`."""
        return lambda: (
            None if self.random.random() < null_rate else self.random.choice(values)
        )

    def skewed(self, values: Sequence) -> Callable:
        """Return a sampler that picks a hot key a third of the time, and uniformly otherwise."""
        return lambda: (
            values[3] if self.random.random() < 1 / 3 else self.random.choice(values)
        )

    def rows(self, count: int, **samplers: Callable) -> list[dict]:
        """Generate `count` rows, sampling each column independently."""
        return [
            {name: sampler() for name, sampler in samplers.items()}
            for _ in range(count)
        ]

    def keyed(self, key: str, keys: Sequence, **samplers: Callable) -> list[dict]:
        """Generate one row per value in `keys`, with that value in the `key` column."""
        return self.rows(len(keys), **{key: iter(keys).__next__}, **samplers)

    def stacked(
        self, source_table: str, count: int, **samplers: Callable
    ) -> list[dict]:
        """Generate distinct rows for one source table of a multi-table extract."""
        timestamps = [
            datetime(2021, 1, 1) + timedelta(seconds=second) for second in range(count)
        ]
        return self.keyed(
            "modifieddate", timestamps, source_table=lambda: source_table, **samplers
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        """Return the rows in random order, with exact duplicates added."""
        with_duplicates = (
            rows + self.random.choices(rows, k=len(rows) // 8) + [rows[0]] * 20
        )
        return self.random.sample(with_duplicates, len(with_duplicates))


def make_timestamps(days: Sequence[date]) -> list[datetime]:
    """Return several timestamps per day, from midnight to the last microsecond."""
    return [
        datetime(day.year, day.month, day.day) + time
        for day in days
        for time in TIMES_OF_DAY
    ]


def odd_orders(draw: EdgeCaseRowGenerator) -> dict[str, list[dict]]:
    """Generate order headers and order lines."""
    timestamp = draw.one(make_timestamps(DAYS))
    amount = draw.one(AMOUNTS)
    headers = draw.keyed(
        "salesorderid",
        ids(160),
        orderdate=timestamp,
        duedate=timestamp,
        shipdate=draw.maybe(make_timestamps(DAYS)),
        onlineorderflag=draw.maybe([True, False], 0.08),
        customerid=draw.one(ids(44)),
        territoryid=draw.maybe(ids(6)),
        freight=amount,
        taxamt=amount,
        totaldue=amount,
        ordernote=draw.maybe([*TEXTS, "long " * 900]),
        modifieddate=timestamp,
    )
    lines = draw.keyed(
        "salesorderdetailid",
        ids(700),
        salesorderid=draw.skewed(ids(170)),
        productid=draw.skewed(ids(18)),
        specialofferid=draw.skewed(ids(7)),
        orderqty=draw.one([1, 1, 2, 3, 10, 0, -1, 100_000]),
        unitprice=amount,
        unitpricediscount=draw.one(DISCOUNTS),
        carriertrackingnumber=draw.maybe(TEXTS),
        modifieddate=timestamp,
    )
    return {"salesorderheader": headers, "salesorderdetail": draw.with_copies(lines)}


def odd_versions(draw: EdgeCaseRowGenerator) -> dict[str, list[dict]]:
    """Generate up to three independent versions per header, with non-chronological version ids."""
    headers = [
        header for _ in range(3) for header in odd_orders(draw)["salesorderheader"]
    ]
    status = draw.one(
        ["placed", "amended", "shipped", "cancelled", "reopened", "Cancelled"]
    )
    metadata = draw.keyed("versionid", ids(380), status=status)
    versions = [
        header | meta
        for header, meta in zip(draw.random.sample(headers, 380), metadata)
    ]
    return {"salesorderversion": draw.with_copies(versions)}


def odd_entities(draw: EdgeCaseRowGenerator) -> dict[str, list[dict]]:
    """Generate customers, people, addresses and products."""
    timestamp = draw.one(make_timestamps(DAYS))
    text = draw.maybe(TEXTS)
    entity_id = draw.one(ids(50))
    staff_id = draw.one(ids(8))
    return {
        "salescustomer": draw.keyed(
            "customerid",
            ids(40),
            personid=draw.maybe(ids(50)),
            storeid=draw.maybe(ids(10), 0.5),
            territoryid=draw.maybe(ids(6)),
            accountnumber=text,
            rowguid=draw.one(TEXTS),
            modifieddate=timestamp,
        ),
        "businessentity": [
            *draw.stacked(
                "person", 60, businessentityid=entity_id, firstname=text, lastname=text
            ),
            *draw.stacked("store", 12, businessentityid=staff_id, name=text),
            *draw.stacked(
                "employee", 10, businessentityid=staff_id, jobtitle=text, loginid=text
            ),
            *draw.stacked(
                "emp_history",
                16,
                businessentityid=staff_id,
                departmentid=draw.maybe(ids(4)),
                startdate=draw.maybe(DAYS[:9]),
                enddate=draw.maybe(DAYS[2:], 0.3),
            ),
            *draw.stacked("Person", 5, businessentityid=entity_id, firstname=text),
            *draw.stacked("category", 2, businessentityid=entity_id, name=text),
        ],
        "businessentityaddress": draw.with_copies(
            draw.rows(
                55,
                businessentityid=entity_id,
                addressid=draw.one(ids(70)),
                modifieddate=timestamp,
            )
        ),
        "address": draw.keyed(
            "addressid",
            ids(60),
            addressline1=draw.one(TEXTS),
            city=draw.one(TEXTS[:4]),
            stateprovinceid=draw.one(ids(6)),
            modifieddate=timestamp,
        ),
        "product": draw.keyed(
            "productid",
            ids(15),
            name=draw.one(TEXTS),
            color=text,
            size=text,
            productsubcategoryid=draw.maybe(ids(6)),
            listprice=draw.one(AMOUNTS),
            modifieddate=timestamp,
        ),
        "specialofferproduct": draw.with_copies(
            draw.rows(
                40,
                specialofferid=draw.skewed(ids(5)),
                productid=draw.one(ids(18)),
                modifieddate=timestamp,
            )
        ),
    }


def odd_lookups(draw: EdgeCaseRowGenerator) -> dict[str, list[dict]]:
    """Generate the sales lookup tables, whose keys may be null or duplicated."""
    text = draw.maybe(TEXTS)
    key = draw.maybe(ids(5))
    code = draw.maybe(TEXTS[:5])
    quantity_limit = draw.maybe([0, 2, 3], 0.4)
    offers = draw.stacked(
        "specialoffer",
        12,
        specialofferid=draw.maybe(ids(7)),
        description=text,
        discountpct=draw.maybe(DISCOUNTS),
        startdate=draw.maybe(DAYS[:6], 0.4),
        enddate=draw.maybe(DAYS[5:], 0.4),
        category=text,
        type=text,
        minqty=quantity_limit,
        maxqty=quantity_limit,
    )
    rates = draw.stacked(
        "currencyrate",
        90,
        currencyrateid=key,
        currencyratedate=draw.maybe(make_timestamps([*DAYS[2:9:2], OUTLIER_DAYS[-1]])),
        tocurrencycode=draw.maybe(TEXTS[1:6]),
        averagerate=draw.maybe(AMOUNTS[:4]),
    )
    return {
        "saleslookup": [
            *draw.stacked(
                "salesterritory",
                8,
                territoryid=key,
                name=text,
                countryregioncode=code,
                groupname=text,
            ),
            *draw.stacked(
                "stateprovince",
                8,
                stateprovinceid=key,
                countryregioncode=code,
                territoryid=key,
            ),
            *draw.stacked("countryregion", 6, countryregioncode=code, name=text),
            *draw.stacked("category", 6, productcategoryid=key, name=text),
            *draw.stacked(
                "subcategory",
                8,
                productsubcategoryid=key,
                name=text,
                productcategoryid=key,
            ),
            *draw.stacked("department", 6, departmentid=key, name=text, groupname=text),
            *draw.stacked(
                "salesperson",
                10,
                businessentityid=draw.maybe(ids(9)),
                territoryid=draw.maybe(ids(5), 0.3),
            ),
            *draw.stacked("currency", 8, currencycode=code, name=text),
            *draw.stacked("currency ", 2, currencycode=code, name=text),
            *offers,
            *rates,
        ]
    }


def odd_care(draw: EdgeCaseRowGenerator) -> dict[str, list[dict]]:
    """Generate member records, care requests and the health-care catalogue."""
    text = draw.maybe(TEXTS)
    category = draw.maybe(TEXTS[:2], 0.05)
    member_ids = [*TEXTS, *(f"m{number}" for number in range(40)), None]
    day = draw.maybe(DAYS + OUTLIER_DAYS, 0.3)
    medicine_code = draw.maybe([-1, 2, 3, 9, 10, 100])
    timestamp = draw.maybe(make_timestamps(DAYS + OUTLIER_DAYS), 0.08)
    second = draw.maybe(SECONDS_OF_DAY, 0.05)

    def sample_deliveries() -> list | None:
        deliveries = draw.rows(
            draw.random.randrange(8), codigo=medicine_code, fecha_entrega=day
        )
        return draw.maybe([deliveries, [*deliveries, None]])()

    member_records = draw.keyed(
        "id_registro",
        ids(200),
        numero_identificacion=draw.skewed(member_ids),
        fecha_nacimiento=draw.maybe(BIRTH_DATES),
        estracto=draw.maybe(["1"] * 40 + NUMBERS, 0.05),
        salario_base=draw.maybe(NUMBERS),
        fecha_retiro=day,
        actualizado=draw.one(make_timestamps(DAYS[:8])),
        **dict.fromkeys(
            ["id_ips", "municipio", "estado_civil", "tipo_usuario", "departamento"],
            category,
        ),
        **dict.fromkeys(
            ["nombre", "cambio_a_eps", "proviene_otra_eps", "nivel_escolaridad"],
            category,
        ),
        **dict.fromkeys(
            [
                "tipo_documento",
                "sexo",
                "tipo_discapacidad",
                "grupo_familiar",
                "empresa",
            ],
            text,
        ),
    )
    requests = draw.keyed(
        "codigo_servicio",
        [*TEXTS, *(f"s{number}" for number in range(300))],
        id_usuario=draw.skewed([*member_ids, "nobody"]),
        id_medico=text,
        fecha_solicitud=timestamp,
        hora_solicitud=second,
        fecha_atencion=timestamp,
        hora_atencion=second,
        servicio_pos=draw.maybe(ids(7)),
        diagnostico=text,
        codigo_formula=draw.maybe(ids(90)),
        entregas=sample_deliveries,
    )
    price = draw.maybe([0.0, 0.1, 12.5, 12.5, -3.0, float("nan")])
    catalogue = [
        *draw.stacked("ips", 6, id_ips=category, nombre=text, nivel=category),
        *draw.stacked(
            "medico", 20, cedula=text, nombre=category, id_ips=draw.maybe(TEXTS[:3])
        ),
        *draw.stacked(
            "servicio",
            12,
            id_servicio_pos=draw.maybe(ids(6)),
            descripcion=category,
            costo=draw.maybe([5, -2, 2**31 - 1]),
        ),
        *draw.stacked(
            "medicamento", 12, codigo=medicine_code, nombre=category, precio=price
        ),
        *draw.stacked("festivo", 20, fecha=day, nombre=text),
        *draw.stacked("IPS", 2, id_ips=category),
    ]
    return {
        "afiliado": member_records,
        "atencion": draw.with_copies(requests),
        "catalogo_salud": draw.with_copies(catalogue),
    }


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every extract, keyed by extract name."""
    draw = EdgeCaseRowGenerator(seed)
    builders = (odd_orders, odd_entities, odd_lookups, odd_care, odd_versions)
    return {name: rows for build in builders for name, rows in build(draw).items()}


def write_extracts(
    output_dir: Path, schema_dir: Path, rows: dict[str, list[dict]]
) -> str:
    """Write every extract using the schemas in `schema_dir`; any missing from `rows` is empty."""
    for name in EXTRACTS:
        schema = pq.read_schema(schema_dir / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
