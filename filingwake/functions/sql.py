"""SQL versions of the label and text functions used to build the datasets.

- `price_return(before, after)`, `direction(before, after)` and `banded_direction(before, after [, band])`
  are null when the price return is undefined, as in `targets`;
- `one_line(text)` replaces line feeds with spaces and trims whitespace;
- `mda_text(text)`, `market_risk_text(text)` and `risk_factors_text(text)` extract a section, or return null.

Spark inlines these functions into the query. Only section extraction runs outside the JVM, as an Arrow UDF.
"""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from filingwake.functions.sections import SECTIONS, make_section_finder
from filingwake.functions.targets import (
    BANDED_DIRECTION_FORMULA,
    DIRECTION_FORMULA,
    FLAT_BAND,
    RETURN_FORMULA,
)
from filingwake.functions.text import WHITESPACE

_PRICES = "earlier DOUBLE, later DOUBLE"
_TEXT = "content STRING"
_SQL_PARAM_NAMES = {"before": "earlier", "after": "later", "band": "band"}
_ESCAPED_WHITESPACE = "".join(f"\\u{ord(character):04x}" for character in WHITESPACE)
_SECTION_BY_FUNCTION_NAME = {f"{section.name}_text": section for section in SECTIONS}

# Maps each function name to its parameters, return type and SQL expression.
SCALAR_FUNCTIONS = {
    "price_return": (_PRICES, "DOUBLE", RETURN_FORMULA.format(**_SQL_PARAM_NAMES)),
    "direction": (_PRICES, "INT", DIRECTION_FORMULA.format(**_SQL_PARAM_NAMES)),
    "banded_direction": (
        f"{_PRICES}, band DOUBLE DEFAULT {FLAT_BAND}D",
        "INT",
        BANDED_DIRECTION_FORMULA.format(**_SQL_PARAM_NAMES),
    ),
    "one_line": (
        _TEXT,
        "STRING",
        f"btrim(replace(content, char(10), ' '), '{_ESCAPED_WHITESPACE}')",
    ),
    **{
        name: (_TEXT, "STRING", f"find_{name}(content).{section.name}.text")
        for name, section in _SECTION_BY_FUNCTION_NAME.items()
    },
}


def register_scalar_functions(
    spark: SparkSession, names: Iterable[str] = tuple(SCALAR_FUNCTIONS)
) -> None:
    """Register the functions in `names` as temporary SQL functions in the session."""
    for name in names:
        if section := _SECTION_BY_FUNCTION_NAME.get(name):
            spark.udf.register(f"find_{name}", make_section_finder([section], ["text"]))
        parameters, return_type, expression = SCALAR_FUNCTIONS[name]
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS {return_type} RETURN {expression}"
        )
