"""Porter stems: golden pairs, and agreement with a plain-Python stemmer on many words."""

import random

from tagsift.functions.porter import with_porter_stem
from tests import brute_force as bf

GOLDEN = """caresses>caress ponies>poni ties>ti caress>caress cats>cat feed>feed agreed>agre
disabled>disabl matting>mat mating>mate meeting>meet milling>mill messing>mess
meetings>meet happy>happi sky>sky relational>relat conditional>condit possibly>possibl
analogy>analog generalization>gener hopeful>hope goodness>good electrical>electr
adoption>adopt opinion>opinion replacement>replac element>element cease>ceas rate>rate
controlling>control roll>roll is>is as>as ies>i saying>sai syzygy>syzygi c++>c++ données>donné"""


def _stems(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "token string")
    return {r["token"]: r["stem"] for r in with_porter_stem(df, "token", "stem").collect()}


def test_golden_stems(spark):
    pairs = [p.split(">") for p in GOLDEN.split()]
    got = _stems(spark, [a for a, _ in pairs])
    assert {a: got[a] for a, _ in pairs} == dict(pairs)


def test_null_token_gives_null(spark):
    df = spark.createDataFrame([(None,)], "token string")
    assert with_porter_stem(df, "token", "stem").first()["stem"] is None


def test_matches_plain_stemmer_on_generated_words(spark):
    rng = random.Random(7)
    letters = "aeiouybcdlmnprstgzwx"
    suffixes = ["", "s", "es", "ies", "ed", "ing", "ational", "ization", "ness", "ful", "ement", "ion", "sion",
                "tion", "ate", "ive", "ous", "ly", "li", "bli", "logi", "alli", "e", "ll", "y", "yy", "eed", "able"]
    words = {"".join(rng.choice(letters) for _ in range(rng.randint(1, 7))) + rng.choice(suffixes)
             for _ in range(4000)}
    words |= {"y", "yy", "yay", "ayyy", "byyy", "yyyes", "sses", "ied", "ing", "eed", "bed", "fizzed", "hopping"}
    got = _stems(spark, sorted(words))
    bad = {w: (got[w], bf.stem(w)) for w in words if got[w] != bf.stem(w)}
    assert not bad
