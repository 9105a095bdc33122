"""Statistical tests for whether a token was drawn at random from an encoding's alphabet.

These are the classic tests from Knuth, "The Art of Computer Programming", section 3.3.2. The null hypothesis is
that the token is random, so a small p-value is evidence of structure: a word, a name, a counter or a placeholder.
"""

from dataclasses import dataclass
from string import ascii_lowercase as LOWER
from string import ascii_uppercase as UPPER
from string import digits as DIGITS

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazegrid.llm.text import let


@dataclass(frozen=True)
class Encoding:
    """An alphabet and the minimum length at which its random tokens are distinguishable from ordinary text."""

    name: str
    alphabet: str
    min_length: int


# Ordered by increasing alphabet size. Ordinary numbers and words match the simple ones, so those need longer tokens.
# A shorter token falls through to the next matching alphabet, where its missing symbols count as structure.
ENCODINGS = (
    Encoding("decimal", DIGITS, 24),
    Encoding("hex", DIGITS + "abcdef", 16),
    Encoding("upper_hex", DIGITS + "ABCDEF", 16),
    Encoding("lower_case", LOWER, 64),
    Encoding("upper_case", UPPER, 64),
    Encoding("base32", UPPER + "234567", 16),
    Encoding("base36", DIGITS + LOWER, 20),
    Encoding("upper_base36", DIGITS + UPPER, 20),
    Encoding("letters", UPPER + LOWER, 24),
    Encoding("base62", DIGITS + UPPER + LOWER, 16),
    Encoding("base64", UPPER + LOWER + DIGITS + "+/", 20),
    Encoding("base64url", UPPER + LOWER + DIGITS + "-_", 20),
)

_CHARACTER_CLASSES = (LOWER, UPPER, DIGITS + "+/-_")

# Coefficients for approximating the complementary error function (Abramowitz and Stegun, formula 7.1.26).
_ERFC_SCALE = 0.3275911
_ERFC_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)

# P-values are binned on a log scale with this many bins per decade, down to _SMALLEST_P_VALUE.
_STEPS_PER_DECADE = 50
_SMALLEST_P_VALUE = 1e-30


def infer_encoding(token: Column) -> Column:
    """Return the narrowest encoding (``name``, ``alphabet``) matching the token's symbols and length, or null."""

    def matches_token(encoding: Column) -> Column:
        return (F.length(token) >= encoding.min_length) & F.regexp_like(
            token, encoding.pattern
        )

    return F.get(F.filter(F.array(*map(_as_struct, ENCODINGS)), matches_token), 0)


def run_battery(token: Column, alphabet: Column) -> Column:
    """Return the p-values of the four tests as a struct: ``symbols``, ``classes``, ``runs`` and ``serial``."""
    size = F.length(alphabet)
    centred = F.transform(
        F.split(token, ""), lambda symbol: F.position(symbol, alphabet) - (size + 1) / 2
    )
    return let(
        centred,
        lambda values: F.struct(
            _symbol_uniformity_test(token, alphabet).alias("symbols"),
            _class_uniformity_test(token, alphabet).alias("classes"),
            _runs_test(values).alias("runs"),
            _serial_correlation_test(values, size).alias("serial"),
        ),
    )


def combined_p_value(battery: Column) -> Column:
    """Combine the four p-values using the Simes method, which allows for correlated tests."""
    sorted_p_values = F.sort_array(
        F.array(battery.symbols, battery.classes, battery.runs, battery.serial)
    )
    return F.array_min(
        F.transform(sorted_p_values, lambda p_value, rank: p_value * 4 / (rank + 1))
    )


def with_structure_flag(df: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Add ``structured``: whether a token's ``p_value`` is significant under the Benjamini-Hochberg procedure.

    At most about ``false_discovery_rate`` of the tokens flagged as structured are actually random. Statistical
    power is low for short tokens and high for long ones, so the procedure is stratified by ``encoding`` and
    power-of-two ``length`` band. It covers all tokens, deduplicated by ``token_hash``. Tokens are counted in bins
    with p-values rounded up, which preserves the guarantee and avoids sorting the tokens.
    Rows with a null p-value are not counted and get a null flag.
    """
    p_value_bin = F.floor(
        -_STEPS_PER_DECADE * F.log10(F.col("p_value") + _SMALLEST_P_VALUE)
    )
    binned = df.withColumns(
        {"band": F.floor(F.log2("length")), "surprise": p_value_bin}
    )
    stratum = ["encoding", "band"]
    bins = (
        binned.dropna(subset="p_value")
        .groupBy(*stratum, "surprise")
        .agg(F.count_distinct("token_hash").alias("n"))
    )
    window = Window.partitionBy(*stratum)
    rank_fraction = F.sum("n").over(window.orderBy(F.desc("surprise"))) / F.sum(
        "n"
    ).over(window)
    passes = (
        F.pow(10.0, -F.col("surprise") / _STEPS_PER_DECADE)
        <= false_discovery_rate * rank_fraction
    )
    cutoffs = (
        bins.withColumn("passes", passes)
        .filter("passes")
        .groupBy(*stratum)
        .agg(F.min("surprise").alias("bar"))
    )
    # Safe to broadcast: there is at most one cutoff per encoding and length band.
    joined = binned.join(F.broadcast(cutoffs), stratum, "left")
    return joined.selectExpr(
        *df.columns, "surprise >= coalesce(bar, surprise + 1) AS structured"
    )


def _as_struct(encoding: Encoding) -> Column:
    fields = vars(encoding) | {"pattern": rf"\A[\Q{encoding.alphabet}\E]*+\z"}
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _symbol_uniformity_test(token: Column, alphabet: Column) -> Column:
    """Run Pearson's chi-squared test that all symbols of the alphabet are equally frequent."""
    length = F.length(token).cast("double")
    size = F.length(alphabet)
    counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: length - F.length(F.replace(token, symbol)),
    )
    return _chi_squared_tail(
        _total(F.transform(counts, lambda n: n * n)) * size / length - length, size - 1
    )


def _class_uniformity_test(token: Column, alphabet: Column) -> Column:
    """Run a chi-squared test on character classes (lowercase, uppercase, other), which has power on short tokens."""

    def fraction(text: Column, chars: str) -> Column:
        return 1 - F.length(F.translate(text, chars, "")) / F.length(text)

    cells = F.array(
        *(
            F.array(fraction(token, chars), fraction(alphabet, chars))
            for chars in _CHARACTER_CLASSES
        )
    )
    terms = F.transform(
        F.filter(cells, lambda cell: cell[1] > 0),
        lambda cell: (cell[0] - cell[1]) ** 2 / cell[1],
    )
    return let(
        terms,
        lambda values: _chi_squared_tail(
            F.length(token) * _total(values), F.size(values) - 1
        ),
    )


def _runs_test(values: Column) -> Column:
    """Test that adjacent symbols switch between the alphabet's lower and upper halves with probability 1/2."""
    num_pairs = F.size(values) - 1
    sign_changes = F.size(
        F.filter(_neighbour_products(values), lambda product: product < 0)
    )
    return _two_sided_p_value((2 * sign_changes - num_pairs) / F.sqrt(num_pairs))


def _serial_correlation_test(values: Column, size: Column) -> Column:
    """Test that the alphabet indices of adjacent symbols are uncorrelated."""
    variance = (size * size - 1) / 12
    return _two_sided_p_value(
        _total(_neighbour_products(values)) / variance / F.sqrt(F.size(values) - 1)
    )


def _neighbour_products(values: Column) -> Column:
    return F.transform(
        F.slice(values, 2, F.size(values)),
        lambda value, prev_index: value * values[prev_index],
    )


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail probability (Wilson-Hilferty approximation), or 1 for zero degrees of freedom."""
    variance = 2 / (9 * dof)
    z_score = (F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance)
    tail = let(
        z_score,
        lambda z: F.when(z > 0, _two_sided_p_value(z) / 2).otherwise(
            1 - _two_sided_p_value(z) / 2
        ),
    )
    return F.when(dof > 0, tail).otherwise(1.0)


def _two_sided_p_value(z_score: Column) -> Column:
    """Return the two-sided p-value of ``z_score`` under the standard normal distribution."""

    def erfc(x: Column) -> Column:
        terms = (
            c * (1 + _ERFC_SCALE * x) ** -power
            for power, c in enumerate(_ERFC_COEFFICIENTS, 1)
        )
        return sum(terms) * F.exp(-x * x)

    return let(F.abs(z_score) / 2**0.5, erfc)
