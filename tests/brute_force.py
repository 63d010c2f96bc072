"""A plain-Python, single-process restatement of the pipeline, used only to check the Spark jobs.

It works row by row on small inputs the tests build or read, with no Spark.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict

ANCHOR = re.compile(r"<a [^>]*/>")
CODE = re.compile(r"<code>.*?</code>", re.S)
TAG = re.compile(r"<[^>]*>")
BREAKS = re.compile(r"[\n\r\t0-9\"/&\\#\-'=()?:!.,;{}*\[\]]")


def clean_tokens(title: str, body: str) -> list[str]:
    t = (title or "") + " " + (body or "")
    t = TAG.sub(" ", CODE.sub(" ", ANCHOR.sub(" ", t)))
    t = BREAKS.sub(" ", t).lower()
    return [x for x in t.split(" ") if x]


def _json_literal(s: str) -> str:
    out = ['"']
    for ch in s or "":
        o = ord(ch)
        if ch == '"':
            out.append('\\"')
        elif ch == "\\":
            out.append("\\\\")
        elif ch == "\n":
            out.append("\\n")
        elif ch == "\r":
            out.append("\\r")
        elif ch == "\t":
            out.append("\\t")
        elif ch == "\b":
            out.append("\\b")
        elif ch == "\f":
            out.append("\\f")
        elif o < 0x20:
            out.append("\\u%04x" % o)
        else:
            out.append(ch)
    out.append('"')
    return "".join(out)


def literal_tokens(title: str, body: str) -> list[str]:
    t = _json_literal(title) + " " + _json_literal(body)
    t = re.sub(r"<a .*?/>", " ", t, flags=re.S)
    t = re.sub(r"<code>.*?</code>", " ", t, flags=re.S)
    t = re.sub(r"<.*?>", " ", t, flags=re.S)
    t = t.replace("\\n", " ")
    t = re.sub(r"[\"/&\\#\-'=()?:!.,;{}*0-9\[\]]", " ", t).lower()
    return [x for x in t.split(" ") if x]


# ---------------------------------------------------------------- Porter stemmer, from the published description
# Endings of steps 2, 3 and 4 with what replaces them.
STEP_2 = dict(ational="ate", tional="tion", enci="ence", anci="ance", izer="ize", bli="ble", alli="al", entli="ent",
              eli="e", ousli="ous", ization="ize", ation="ate", ator="ate", alism="al", iveness="ive", fulness="ful",
              ousness="ous", aliti="al", iviti="ive", biliti="ble", logi="log")
STEP_3 = dict(icate="ic", ative="", alize="al", iciti="ic", ical="ic", ful="", ness="")
STEP_4 = dict.fromkeys("al ance ence er ic able ible ant ement ment ent sion tion ou ism ate iti ous ive ize".split(), "")
STEP_4 |= {"sion": "s", "tion": "t"}


def marks(part: str) -> str:
    """``part`` with v for each vowel and c for each consonant; y is a vowel behind a consonant."""
    out = ""
    for ch in part:
        out += "v" if ch in "aeiou" or ch == "y" and out[-1:] == "c" else "c"
    return out


def measure(part: str) -> int:
    """The m of [C](VC)^m[V]."""
    return len(re.findall("v+c+", marks(part)))


def short_end(part: str) -> bool:
    """The condition *o: ends consonant, vowel, consonant, the last not w, x or y."""
    return marks(part).endswith("cvc") and part[-1] not in "wxy"


def replace_longest(word: str, endings: dict[str, str], least: int) -> str:
    found = max((e for e in endings if word.endswith(e)), key=len, default=None)
    if found is None:
        return word
    rest = word[:-len(found)]
    kept = rest + endings[found] if endings is STEP_4 else rest
    return rest + endings[found] if measure(kept) >= least else word


def stem(word: str) -> str:
    if word is None or len(word) < 3:
        return word
    word = re.sub(r"(ss|i)es\Z|(?<=[^s])s\Z", lambda m: m[1] or "", word)
    past = re.fullmatch(r"(?s)(.*?)(eed|ed|ing)", word)
    if past and past[2] == "eed":
        word = past[1] + ("ee" if measure(past[1]) else "eed")
    elif past and "v" in marks(past[1]):
        word = past[1]
        if re.search(r"(at|bl|iz)\Z", word):
            word += "e"
        elif re.search(r"(.)\1\Z", word, re.S) and marks(word)[-1] == "c":
            word = word if word[-1] in "lsz" else word[:-1]
        elif measure(word) == 1 and short_end(word):
            word += "e"
    if word.endswith("y") and "v" in marks(word[:-1]):
        word = word[:-1] + "i"
    word = replace_longest(replace_longest(word, STEP_2, 1), STEP_3, 1)
    word = replace_longest(word, STEP_4, 2)
    if word.endswith("e") and measure(word[:-1]) > (1 if short_end(word[:-1]) else 0):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and measure(word) > 1 else word


# ---------------------------------------------------------------- pages and labels
def parse_items(pages: list[dict]) -> list[dict]:
    seen, out = set(), []
    for p in pages:
        if p["page_id"] in seen:
            continue
        seen.add(p["page_id"])
        try:
            obj = json.loads(p["payload"])
        except (ValueError, TypeError):
            continue
        if not isinstance(obj, dict) or not isinstance(obj.get("items"), list):
            continue
        for pos, it in enumerate(obj["items"]):
            if not isinstance(it, dict) or it.get("question_id") is None:
                continue
            out.append({"page_id": p["page_id"], "position": pos, "fetched_at": p["fetched_at"],
                        "question_id": int(it["question_id"]), "title": it.get("title") or "",
                        "body": it.get("body") or "", "tags": list(it.get("tags") or []),
                        "last_activity_date": it.get("last_activity_date")})
    return out


def latest(items: list[dict]) -> dict[int, dict]:
    best = {}
    for it in items:
        key = (it["last_activity_date"] is not None, it["last_activity_date"] or 0, it["fetched_at"],
               it["page_id"], -it["position"])
        cur = best.get(it["question_id"])
        if cur is None or key > cur[0]:
            best[it["question_id"]] = (key, it)
    return {q: v[1] for q, v in best.items()}


def current_labels(requests: list[dict]) -> dict[int, int]:
    seen, best = set(), {}
    for r in requests:
        if r["request_id"] in seen or r["label"] not in (0, 1):
            continue
        seen.add(r["request_id"])
        key = (r["requested_at"], r["request_id"])
        cur = best.get(r["question_id"])
        if cur is None or key > cur[0]:
            best[r["question_id"]] = (key, r["label"])
    return {q: v[1] for q, v in best.items()}


def corpus(pages, requests, stop_list, default_words) -> dict[int, dict]:
    items = parse_items(pages)
    stop = set(default_words) | set(stop_list) | {t for it in items for t in it["tags"] if t is not None}
    labels = current_labels(requests)
    out = {}
    for q, it in latest(items).items():
        toks = [t for t in clean_tokens(it["title"], it["body"]) if t not in stop]
        out[q] = {"stems": [stem(t) for t in toks], "tags": it["tags"], "label": labels.get(q)}
    return out


# ---------------------------------------------------------------- model
def fit(docs: dict[int, tuple[list[str], int]], integer_idf=False, vocabulary_divisor=False):
    """docs: id -> (stems, label).  Returns (centroids {label: {word: w}}, idf {word: v}, sizes)."""
    n = len(docs)
    df = Counter(w for stems, _ in docs.values() for w in set(stems) if w not in ("", " ", "\n"))
    vocab = {w for w, c in df.items() if c >= 2}
    idf = {w: math.log(math.floor(n / df[w]) if integer_idf else n / df[w]) for w in vocab}
    sizes = Counter(lab for _, lab in docs.values())
    sums = defaultdict(lambda: defaultdict(float))
    for stems, lab in docs.values():
        for w, tf in Counter(stems).items():
            if w in vocab:
                sums[lab][w] += tf * idf[w]
    cents = {}
    for lab in sizes:
        div = len(vocab) if vocabulary_divisor else sizes[lab]
        cents[lab] = {w: v / div for w, v in sums[lab].items()}
    return cents, idf, sizes


def distances(stems: list[str], cents, idf, truncate=False) -> dict[int, float]:
    q = {w: tf * idf[w] for w, tf in Counter(stems).items() if w in idf}
    out = {}
    for lab, c in cents.items():
        d = math.sqrt(sum((c.get(w, 0.0) - q.get(w, 0.0)) ** 2 for w in set(idf)))
        out[lab] = math.floor(d) if truncate else d
    return out


def predict(dist: dict[int, float]):
    if not dist:
        return None
    return min(dist.items(), key=lambda kv: (kv[1], -kv[0]))[0]
