"""Unsupervised entity resolution for client records, without pairwise comparisons.

A match key is a combination of fields, such as first name, patronymic and date of birth. Records
that share a key are linked regardless of their other fields, so a match survives a new passport or
surname. Names are compared phonetically. The rest is estimated from the data:

- A rare spelling within one edit of a much more frequent one is corrected as a typo.
- Value frequencies give the probability that an unrelated client shares a record's key.
- Each key's true duplicate rate is estimated from the matches beyond those expected by chance.
- Bayes' rule combines the two into the probability that a shared key is a true match. Common
  names and placeholder values often collide by chance, so they are not evidence of a match.
"""

import unicodedata
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.operators.graph import with_component
from fraudloom.operators.joins import lookup, union_by_name
from fraudloom.session import shuffle_partitions
from fraudloom.storage.scratch import materialize

NAME_FIELDS = ("last_name", "first_name", "patronymic")
FIELDS = (*NAME_FIELDS, "date_of_birth", "passport_num", "phone")

# Relatives share surnames, patronymics, phones and even birthdays, so every key must include a
# field that distinguishes them.
MATCH_KEYS = tuple(
    key
    for size in (3, 4)
    for key in combinations(FIELDS, size)
    if "first_name" in key or "passport_num" in key
)

# Cyrillic-to-Latin transliteration table. The hard and soft signs are dropped.
_CYRILLIC = "абвгдеёжзийклмнопрстуфхцчшщыэюяъь"
_CYRILLIC_TRANSLITERATION = "abvgdeezziiklmnoprstufhccssieua"
# Romanizations of a Cyrillic letter, mapped to the same letter as in the table above.
_LATIN_SPELLINGS = {
    "shch|sh": "s",
    "zh": "z",
    "kh": "h",
    "ch|ts": "c",
    "y[oe]": "e",
    "yu": "u",
    "ya": "a",
    "[yj]": "i",
}
# Phonetically equivalent spellings in a normalized name, mapped to a canonical form.
_PHONETIC_RULES = {
    "x": "ks",
    "w": "v",
    "ph": "f",
    "i+(?=[aeu])": "",
    "(?<=[dt])er$": "r",
    r"(.)\1+": "$1",
}
# A correction needs at least this multiple of the typo's client count, and this many letters.
_TYPO_FREQUENCY_RATIO = 8
_TYPO_MIN_LENGTH = 5
# Accented Latin letters mapped to their base letters.
_ACCENT_MAP = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower()
}


def normalize_name(name: Column) -> Column:
    """Lowercase a name, strip accents and non-letters, and unify Cyrillic and Latin spellings."""
    letters = "".join(_ACCENT_MAP) + _CYRILLIC
    replacements = "".join(_ACCENT_MAP.values()) + _CYRILLIC_TRANSLITERATION
    text = F.regexp_replace(
        F.translate(F.lower(name), letters, replacements), r"\P{L}", ""
    )
    for pattern, replacement in _LATIN_SPELLINGS.items():
        text = F.regexp_replace(text, pattern, replacement)
    return text


def phonetic_key(name: Column) -> Column:
    """Apply `normalize_name` and unify variants such as Наталья and Наталия, or Maksim and Maxim."""
    text = normalize_name(name)
    for pattern, replacement in _PHONETIC_RULES.items():
        text = F.regexp_replace(text, pattern, replacement)
    return text


def match_clients(records: DataFrame, min_probability: float = 0.9) -> DataFrame:
    """Resolve each distinct client ID to a `person_id`, the person's smallest client ID.

    `n_clients` counts the person's client IDs. For a matched ID, `matched_on` lists the fields of
    its best match and `probability` gives the confidence of that match.
    """
    identities = materialize(
        _correct_typos(materialize(_normalize_identities(records)))
    )
    clients = identities.select("node").distinct()
    keys = materialize(_build_match_keys(identities, max(1, clients.count())))
    links = materialize(_find_confident_links(keys, min_probability))
    best_matches = links.groupBy("node").agg(
        F.max(F.struct("probability", "matched_on")).alias("best")
    )
    return (
        with_component(clients, links)
        .join(best_matches, "node", "left")
        .select("node", "root", "size", "best.matched_on", "best.probability")
        .withColumnsRenamed(
            {"node": "client_id", "root": "person_id", "size": "n_clients"}
        )
    )


def match_to_register(manual_records: DataFrame, register: DataFrame) -> DataFrame:
    """Resolve each manually entered `record_id` to a person using `match_clients`.

    `known_as` is the person's smallest client ID in the register, or null if new to the bank.
    """
    matches = materialize(match_clients(union_by_name([register, manual_records])))
    registered = matches.join(register.select("client_id").distinct(), "client_id")
    registered = registered.groupBy("person_id").agg(
        F.min("client_id").alias("known_as")
    )
    records = lookup(
        manual_records.select("record_id", "client_id"), matches, ["client_id"]
    )
    return lookup(records, registered, ["person_id"])


def _normalize_identities(records: DataFrame) -> DataFrame:
    """Normalize each distinct client record, keyed by `node`. Empty fields become null."""
    normalized_cols = {name: phonetic_key(F.col(name)) for name in NAME_FIELDS} | {
        "date_of_birth": F.to_date("date_of_birth").cast("string"),
        "passport_num": F.regexp_replace(F.upper("passport_num"), r"[^\p{L}0-9]", ""),
        "phone": F.regexp_replace("phone", "[^0-9]", ""),
    }
    deduplicated = (
        records.selectExpr("client_id AS node", *FIELDS)
        .dropna(subset="node")
        .distinct()
    )
    return deduplicated.withColumns(normalized_cols).replace(
        "", None, subset=list(FIELDS)
    )


def _correct_typos(identities: DataFrame) -> DataFrame:
    """Replace each rare name with the most frequent name within one interior edit or transposition.

    Two such names are equal after deleting at most one letter from each, so joining on deletion
    variants avoids pairwise comparisons. The first and last letters must match, since they alone
    distinguish Marina from Karina, or Aleksandr from Aleksandra.
    """
    name_counts = materialize(
        identities.unpivot("node", list(NAME_FIELDS), "field", "name")
        .filter(F.length("name") >= _TYPO_MIN_LENGTH - 1)
        .groupBy("field", "name")
        .agg(F.count_distinct("node").alias("n"))
    )
    inner_positions = F.sequence(F.lit(2), F.length("name") - 1)
    deletions = F.transform(
        inner_positions, lambda pos: F.overlay("name", F.lit(""), pos, 1)
    )
    variants = name_counts.withColumn(
        "form", F.explode(F.array_append(deletions, F.col("name")))
    )
    most_frequent = variants.filter(F.length("name") >= _TYPO_MIN_LENGTH).groupBy(
        "field", "form"
    )
    most_frequent = most_frequent.agg(F.max(F.struct("n", "name")).alias("usual"))
    corrections = materialize(
        lookup(variants, most_frequent, ["field", "form"], "inner")
        .filter(F.col("usual.n") >= _TYPO_FREQUENCY_RATIO * F.col("n"))
        .groupBy("field", "name")
        .agg(F.max("usual")["name"].alias("meant"))
    )
    for field in NAME_FIELDS:
        field_corrections = (
            corrections.filter(F.col("field") == field)
            .drop("field")
            .toDF(field, "meant")
        )
        identities = lookup(identities, field_corrections, [field])
        identities = identities.withColumn(field, F.coalesce("meant", field)).drop(
            "meant"
        )
    return identities


def _build_match_keys(identities: DataFrame, n_clients: int) -> DataFrame:
    """Return each client's distinct match keys (`token`) and collision probabilities (`chance`).

    A key containing a value unique to one client cannot match, so its token is null.
    """
    value_counts = materialize(
        identities.unpivot("node", list(FIELDS), "field", "value")
        .groupBy("field", "value")
        .agg(F.count_distinct("node").alias("holders"))
    )
    for field in FIELDS:
        field_counts = (
            value_counts.filter(F.col("field") == field)
            .drop("field")
            .toDF(field, f"{field}_holders")
        )
        identities = lookup(identities, field_counts, [field])
    key_exprs = [
        f"""struct('{"+".join(key)}' AS matched_on,
                   concat('{key_index}|', {", '|', ".join(key)}) AS token,
                   least({", ".join(f"{field}_holders" for field in key)}) > 1 AS shareable,
                   {" * ".join(f"({field}_holders / {n_clients})" for field in key)} AS share)"""
        for key_index, key in enumerate(MATCH_KEYS)
    ]
    collision_prob = -F.expm1(-F.col("share") * (n_clients - 1))
    return (
        # Partition by client first so that deduplicating the exploded keys needs no shuffle.
        identities.repartition(shuffle_partitions(identities.sparkSession), "node")
        .selectExpr("node", f"inline(array({', '.join(key_exprs)}))")
        .dropna(subset="token")
        .distinct()
        .withColumn("token", F.when(F.col("shareable"), F.col("token")))
        .select("node", "matched_on", "token", collision_prob.alias("chance"))
    )


def _find_confident_links(keys: DataFrame, min_probability: float) -> DataFrame:
    """Return keys shared by multiple clients whose match probability meets `min_probability`."""
    collision_prob = F.col("chance")
    n_clients = F.col("count")
    candidate_keys = keys.dropna(subset="token")
    token_counts = candidate_keys.groupBy("matched_on", "token", "chance").count()
    unique_keys = keys.filter(F.isnull("token")).withColumn("count", F.lit(1))
    excess_matches = F.sum(n_clients * ((n_clients > 1).cast("int") - collision_prob))
    duplicate_rates = (
        union_by_name([token_counts, unique_keys])
        .groupBy("matched_on")
        .agg(
            F.try_divide(excess_matches, F.sum(n_clients * (1 - collision_prob))).alias(
                "rate"
            )
        )
    )
    rate = F.col("rate")
    confident_tokens = (
        lookup(
            token_counts.filter(n_clients > 1),
            duplicate_rates.filter(rate > 0),
            ["matched_on"],
            "inner",
        )
        .select(
            "token", (rate / (rate + (1 - rate) * collision_prob)).alias("probability")
        )
        .filter(F.col("probability") >= min_probability)
    )
    return lookup(candidate_keys, confident_tokens, ["token"], "inner")
