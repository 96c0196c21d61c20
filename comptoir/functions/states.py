"""Names of the Brazilian states."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from comptoir.functions.quoting import collection_literal

# Maps state codes to dashboard display names. MS is displayed as its code.
STATE_NAMES = {
    "AC": "Acre",
    "AL": "Alagoas",
    "AM": "Amazonas",
    "AP": "Amapá",
    "BA": "Bahia",
    "CE": "Ceará",
    "DF": "Distrito Federal",
    "ES": "Espírito Santo",
    "GO": "Goiás",
    "MA": "Maranhão",
    "MG": "Minas Gerais",
    "MT": "Mato Grosso",
    "PA": "Pará",
    "PB": "Paraíba",
    "PE": "Pernambuco",
    "PI": "Piauí",
    "PR": "Paraná",
    "RJ": "Rio de Janeiro",
    "RN": "Rio Grande do Norte",
    "RO": "Rondônia",
    "RR": "Roraima",
    "RS": "Rio Grande do Sul",
    "SC": "Santa Catarina",
    "SE": "Sergipe",
    "SP": "São Paulo",
    "TO": "Tocantins",
}


def state_name(code: Column | str) -> Column:
    """Look up the name for a state code. Unmapped values pass through unchanged."""
    names = collection_literal(STATE_NAMES, "map<string,string>")
    return F.coalesce(F.try_element_at(names, code), code)
