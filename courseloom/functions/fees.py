"""Parse currencies and amounts from free-text tuition fees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENCIES = {"€": "EUR", "£": "GBP", "$": "USD"}

# A comma or dot can be a thousands or decimal separator, depending on how many digits follow it.
_AMOUNT = r"[0-9]++(?:[.,][0-9]{3}(?![0-9]))*+(?:[.,][0-9]{1,2}(?![0-9]))?"
_THOUSANDS_SEPARATOR = r"[.,](?=[0-9]{3})"


def currency_of(fees: Column | str) -> Column:
    """Return the currency code for the first currency symbol in the text, or null if there is none."""
    symbol = F.regexp_extract(fees, f"[{''.join(CURRENCIES)}]", 0)
    return F.try_element_at(
        F.create_map(*(F.lit(text) for pair in CURRENCIES.items() for text in pair)),
        symbol,
    )


def amounts_in(fees: Column | str) -> Column:
    """Extract all amounts in order of appearance. Null input returns an empty array."""

    def parse_amount(amount: Column) -> Column:
        return F.translate(
            F.regexp_replace(amount, _THOUSANDS_SEPARATOR, ""), ",", "."
        ).cast("double")

    return F.transform(
        F.regexp_extract_all(F.coalesce(fees, F.lit("")), F.lit(_AMOUNT), 0),
        parse_amount,
    )
