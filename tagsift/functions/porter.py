"""Porter stemming (M.F. Porter, "An algorithm for suffix stripping", 1980)
as staged native Spark expressions.

The stemmer follows the implementation Porter himself published for the
algorithm, including its three departures from the paper: words of one or two
characters are left alone, step 2 maps ``bli`` to ``ble`` (instead of
``abli`` to ``able``) and step 2 adds ``logi`` to ``log``.  Within a step the
first suffix that matches decides, even when its condition then fails.

Vowels are ``a e i o u`` and ``y`` after a consonant; every other character
(digits, symbols, non-ASCII letters) is a consonant.  To express that with
regular expressions the word is first rewritten so that each consonant ``y``
becomes ``Y``; then ``[aeiouy]`` is exactly the vowel class and the marker is
undone at the end.  Input tokens are expected in lower case, which is what the
cleaning functions produce.

Each step is its own projection, because a step reads the previous word many
times and nesting the steps in one expression would multiply its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Character classes over a word whose consonant y is written Y.
MEASURE_ABOVE_0 = r"[aeiouy][^aeiouy]"
MEASURE_ABOVE_1 = r"(?s)[aeiouy][^aeiouy].*[aeiouy][^aeiouy]"
HAS_VOWEL = r"[aeiouy]"
ENDS_CVC = r"[^aeiouy][aeiouy][^aeiouywxY]\z"
ENDS_DOUBLE_CONSONANT = r"([^aeiouy])\1\z"

# Step 2 rules in order: (suffix, replacement), applied when the stem has m > 0.
STEP2_RULES = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("bli", "ble"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
    ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
    ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"),
    ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"), ("logi", "log"),
]

# Step 3 rules in order, applied when the stem has m > 0.
STEP3_RULES = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
]

# Step 4 suffixes in order, removed when the stem has m > 1.  "ion" only
# counts as a match after s or t.
STEP4_SUFFIXES = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
    "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def _cut(w: Column, n: int) -> Column:
    """The word without its last n characters."""
    return w.substr(F.lit(1), F.length(w) - F.lit(n))


def _m_gt0(stem: Column) -> Column:
    return stem.rlike(MEASURE_ABOVE_0)


def _m_gt1(stem: Column) -> Column:
    return stem.rlike(MEASURE_ABOVE_1)


def _m_eq1(stem: Column) -> Column:
    return _m_gt0(stem) & ~_m_gt1(stem)


def _suffix_match(w: Column, rules) -> Column:
    """1-based index of the first listed suffix the word ends with, 0 when none.

    A rule is (suffix, replacement) or ((condition, length), replacement).
    Only integer literals sit in the branches, which keeps the generated code
    small enough for the JIT compiler.
    """
    expr = None
    for k, (suffix, _) in enumerate(rules, start=1):
        hit = w.endswith(suffix) if isinstance(suffix, str) else suffix[0]
        expr = F.when(hit, F.lit(k)) if expr is None else expr.when(hit, F.lit(k))
    return expr.otherwise(F.lit(0))


def _apply_match(w: Column, match: Column, rules, condition) -> Column:
    """Replace the matched suffix when the remaining stem meets ``condition``."""
    lengths = F.array(*[F.lit(len(s) if isinstance(s, str) else s[1]) for s, _ in rules])
    replacements = F.array(*[F.lit(r) for _, r in rules])
    n = F.when(match > 0, F.element_at(lengths, match)).otherwise(F.lit(0))
    stem = w.substr(F.lit(1), F.length(w) - n)
    replaced = F.concat(stem, F.element_at(replacements, match))
    return F.when((match > 0) & condition(stem), replaced).otherwise(w)


def mark_consonant_y(word: Column) -> Column:
    """Write every consonant y as Y: a leading y, and any y after a vowel."""
    marked = F.regexp_replace(F.regexp_replace(word, "^y", "Y"), "([aeiouy])y", "$1Y")
    return F.when(word.contains("y"), marked).otherwise(word)


def step1a(w: Column) -> Column:
    return (F.when(w.endswith("sses"), _cut(w, 2))
            .when(w.endswith("ies"), F.concat(_cut(w, 3), F.lit("i")))
            .when(w.endswith("ss"), w)
            .when(w.endswith("s"), _cut(w, 1))
            .otherwise(w))


def step1b_needs_fix(w: Column) -> Column:
    """True when step 1b removes ``ed`` or ``ing`` and the stem must be tidied."""
    return (~w.endswith("eed")) & (
        (w.endswith("ed") & _cut(w, 2).rlike(HAS_VOWEL))
        | (w.endswith("ing") & _cut(w, 3).rlike(HAS_VOWEL)))


def step1b_strip(w: Column) -> Column:
    return (F.when(w.endswith("eed"), F.when(_m_gt0(_cut(w, 3)), _cut(w, 1)).otherwise(w))
            .when(w.endswith("ed") & _cut(w, 2).rlike(HAS_VOWEL), _cut(w, 2))
            .when(w.endswith("ing") & _cut(w, 3).rlike(HAS_VOWEL), _cut(w, 3))
            .otherwise(w))


def step1b_fix(w: Column) -> Column:
    double = w.rlike(ENDS_DOUBLE_CONSONANT)
    return (F.when(w.endswith("at") | w.endswith("bl") | w.endswith("iz"), F.concat(w, F.lit("e")))
            .when(double & ~w.rlike(r"[lsz]\z"), _cut(w, 1))
            .when(double, w)
            .when(_m_eq1(w) & w.rlike(ENDS_CVC), F.concat(w, F.lit("e")))
            .otherwise(w))


def step1c(w: Column) -> Column:
    return F.when((w.endswith("y") | w.endswith("Y")) & _cut(w, 1).rlike(HAS_VOWEL),
                  F.concat(_cut(w, 1), F.lit("i"))).otherwise(w)


def step4_rules(w: Column):
    """Step 4 as (suffix, "") rules; "ion" only matches after s or t."""
    return [((w.endswith("sion") | w.endswith("tion"), 3), "") if sfx == "ion" else (sfx, "")
            for sfx in STEP4_SUFFIXES]


def step5(w: Column) -> Column:
    stem = _cut(w, 1)
    drop_e = w.endswith("e") & (_m_gt1(stem) | (_m_eq1(stem) & ~stem.rlike(ENDS_CVC)))
    return F.when(drop_e, stem).otherwise(w)


def step5b(w: Column) -> Column:
    return F.when(w.endswith("ll") & _m_gt1(w), _cut(w, 1)).otherwise(w)


def with_porter_stem(df: DataFrame, token: str, stem: str) -> DataFrame:
    """Add column ``stem`` holding the Porter stem of column ``token``.

    Null tokens give null stems.  The work is one projection per step over
    the rows of ``df``, all in native expressions.
    """
    w, fix = "__stem_w", "__stem_fix"
    steps = [step1a]
    out = df.withColumn(w, mark_consonant_y(F.col(token)))
    for step in steps:
        out = out.withColumn(w, step(F.col(w)))
    out = out.withColumn(fix, step1b_needs_fix(F.col(w))).withColumn(w, step1b_strip(F.col(w)))
    out = out.withColumn(w, F.when(F.col(fix), step1b_fix(F.col(w))).otherwise(F.col(w)))
    out = out.withColumn(w, step1c(F.col(w)))
    for rules_of, condition in ((lambda c: STEP2_RULES, _m_gt0), (lambda c: STEP3_RULES, _m_gt0),
                                (step4_rules, _m_gt1)):
        rules = rules_of(F.col(w))
        out = out.withColumn(fix, _suffix_match(F.col(w), rules))
        out = out.withColumn(w, _apply_match(F.col(w), F.col(fix), rules, condition))
    for step in (step5, step5b):
        out = out.withColumn(w, step(F.col(w)))
    short = F.length(F.col(token)) <= 2
    result = F.when(short, F.col(token)).otherwise(F.translate(F.col(w), "Y", "y"))
    return out.withColumn(stem, result).drop(w, fix)
