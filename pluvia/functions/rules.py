"""Business rule tables as native Column expressions.

Every classifier is a literal map lookup or an ordered ``CASE WHEN`` chain, so
it stays inside whole-stage code generation; none needs a Python UDF.  Labels
are output values and keep their Portuguese spelling.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_LABEL = "Desconhecido"

# Brazilian states (UF codes) by macro region.
REGION_STATES: dict[str, tuple[str, ...]] = {
    "Sudeste": ("SP", "RJ", "MG", "ES"),
    "Sul": ("RS", "SC", "PR"),
    "Nordeste": ("BA", "CE", "PE", "MA", "PB", "RN", "AL", "SE", "PI"),
    "Norte": ("AM", "PA", "RO", "RR", "AC", "AP", "TO"),
    "Centro-Oeste": ("MT", "MS", "GO", "DF"),
}

# WMO weather interpretation codes and their Portuguese descriptions.
WMO_DESCRIPTIONS: dict[int, str] = {
    0: "Céu limpo",
    1: "Predominantemente limpo",
    2: "Parcialmente nublado",
    3: "Nublado",
    45: "Nevoeiro",
    48: "Nevoeiro com geada",
    51: "Garoa leve",
    53: "Garoa moderada",
    55: "Garoa intensa",
    61: "Chuva fraca",
    63: "Chuva moderada",
    65: "Chuva forte",
    71: "Neve fraca",
    80: "Pancadas de chuva",
    81: "Pancadas moderadas",
    82: "Pancadas violentas",
    95: "Tempestade",
    99: "Tempestade com granizo",
}

# Product macro groups and the keywords that select them; the first group
# with a keyword contained in the lower-cased category name wins.
CATEGORY_GROUP_KEYWORDS: list[tuple[str, tuple[str, ...]]] = [
    ("Eletrônicos", ("electronics", "computer", "tablet", "telephony")),
    ("Casa e Decoração", ("furniture", "home", "bed", "bath", "kitchen")),
    ("Moda e Esporte", ("fashion", "shoes", "watches", "sport")),
    ("Saúde e Beleza", ("health", "beauty", "perfumery", "baby")),
    ("Alimentos", ("food", "drinks", "market")),
    ("Auto e Ferramentas", ("auto", "construction", "tools")),
    ("Livros e Cultura", ("books", "music", "dvds", "art")),
]
OTHER_GROUP = "Outros"

# Official names of the states by their codes.
STATE_NAMES: dict[str, str] = {
    "AC": "Acre", "AL": "Alagoas", "AM": "Amazonas", "AP": "Amapá", "BA": "Bahia", "CE": "Ceará", "DF": "Distrito Federal",
    "ES": "Espírito Santo", "GO": "Goiás", "MA": "Maranhão", "MG": "Minas Gerais", "MS": "Mato Grosso do Sul", "MT": "Mato Grosso",
    "PA": "Pará", "PB": "Paraíba", "PE": "Pernambuco", "PI": "Piauí", "PR": "Paraná", "RJ": "Rio de Janeiro",
    "RN": "Rio Grande do Norte", "RO": "Rondônia", "RR": "Roraima", "RS": "Rio Grande do Sul", "SC": "Santa Catarina",
    "SE": "Sergipe", "SP": "São Paulo", "TO": "Tocantins",
}

# Weather dimension rows: category, is_precipitation, comfort_score,
# online_shopping_tendency.
WEATHER_DIMENSION: list[tuple[str, bool, int, str]] = [
    ("Céu limpo", False, 5, "Neutra"),
    ("Agradável", False, 4, "Neutra"),
    ("Chuva leve", True, 3, "Alta"),
    ("Chuva intensa", True, 2, "Alta"),
    ("Quente", False, 3, "Neutra"),
    ("Calor extremo", False, 2, "Alta"),
    ("Frio", False, 3, "Alta"),
]

# Temperature bands, left-closed: (lower, upper, label).
TEMP_BANDS: list[tuple[float, float, str]] = [
    (-10, 10, "Muito frio"),
    (10, 18, "Frio"),
    (18, 24, "Agradável"),
    (24, 30, "Quente"),
    (30, 50, "Muito quente"),
]


def _literal_map(pairs) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in pairs))


def _lookup(mapping: Column, key: Column, default: str) -> Column:
    return F.coalesce(F.try_element_at(mapping, key), F.lit(default))


def not_nan(c: Column) -> Column:
    """NULL for NaN, so comparisons with a missing reading are false."""
    return F.when(F.isnan(c), None).otherwise(c)


def region(state: Column) -> Column:
    """Macro region of an exact (upper-case) state code, else 'Desconhecido'."""
    pairs = [(uf, name) for name, states in REGION_STATES.items() for uf in states]
    return _lookup(_literal_map(pairs), state, UNKNOWN_LABEL)


def state_name(code: Column) -> Column:
    """Official name of an upper-case state code; NULL for any other text."""
    return F.try_element_at(_literal_map(STATE_NAMES.items()), code)


def weather_desc(code: Column) -> Column:
    """Portuguese description of a WMO code, else 'Desconhecido'."""
    return _lookup(_literal_map(WMO_DESCRIPTIONS.items()), code, UNKNOWN_LABEL)


def weather_category(rain_mm: Column, temp_mean_c: Column) -> Column:
    """Six-way day class; rain outranks temperature and a NULL fails every test."""
    rain, temp = not_nan(rain_mm), not_nan(temp_mean_c)
    return (
        F.when(rain >= 10, "Chuva intensa")
        .when(rain >= 1, "Chuva leve")
        .when(temp >= 30, "Calor extremo")
        .when(temp >= 24, "Quente")
        .when(temp <= 15, "Frio")
        .otherwise("Agradável")
    )


def season(month: Column) -> Column:
    """Southern-hemisphere season of a month number."""
    return (
        F.when(month.isin(12, 1, 2), "Verão")
        .when(month.isin(3, 4, 5), "Outono")
        .when(month.isin(6, 7, 8), "Inverno")
        .otherwise("Primavera")
    )


def period_of_day(hour: Column) -> Column:
    return (
        F.when((hour >= 6) & (hour < 12), "Manhã")
        .when((hour >= 12) & (hour < 18), "Tarde")
        .when((hour >= 18) & (hour < 23), "Noite")
        .otherwise("Madrugada")
    )


def temp_band(temp: Column) -> Column:
    """Left-closed temperature band; NULL outside [-10, 50) or when missing."""
    t = not_nan(temp)
    expr = None
    for lo, hi, label in TEMP_BANDS:
        cond = (t >= lo) & (t < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def is_rainy(rain_mm: Column) -> Column:
    """At least 1 mm of rain; a missing reading is not rainy."""
    return F.coalesce(not_nan(rain_mm) >= 1, F.lit(False))


def category_group(category: Column) -> Column:
    """Macro group by case-insensitive substring keywords, first group wins."""
    lowered = F.lower(category)
    expr = None
    for group, words in CATEGORY_GROUP_KEYWORDS:
        cond = F.lit(False)
        for w in words:
            cond = cond | lowered.contains(w)
        expr = F.when(cond, group) if expr is None else expr.when(cond, group)
    return F.coalesce(expr.otherwise(OTHER_GROUP), F.lit(OTHER_GROUP))


def heat_index(temp: Column, humidity: Column | None = None) -> Column:
    """Apparent temperature; missing temperature counts as 25 and humidity as 60."""
    t = F.coalesce(not_nan(temp), F.lit(25.0))
    h = F.lit(60.0) if humidity is None else F.coalesce(not_nan(humidity), F.lit(60.0))
    vapour = h / 100.0 * 6.105 * F.exp(F.lit(17.27) * t / (F.lit(237.7) + t))
    return t + F.lit(0.33) * vapour - F.lit(4.0)


def ticket_medio(revenue: Column, items: Column) -> Column:
    """Revenue per item, a count below 1 counting as 1; NULL when revenue is."""
    return revenue / F.when(items < 1, F.lit(1)).otherwise(items)


def title_case(text: Column) -> Column:
    """Capitalise a letter that starts the text or follows a non-letter.

    ``initcap`` only capitalises after spaces ("d'oeste" -> "D'oeste"); here
    the text is split into runs of letters and non-letters and each run is
    capitalised on its own, giving "D'Oeste".
    """
    runs = F.regexp_extract_all(text, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")


def wind_kmh(metres_per_second: Column) -> Column:
    """Metres per second to km/h, rounded half to even to one decimal."""
    return F.bround(metres_per_second * 3.6, 1)
