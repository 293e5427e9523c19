"""Keyed surrogates for personal data, in built-in expressions only.

Emails, phone and card numbers, IP addresses, IBANs and titled names are
replaced by invented ones of the same kind. The same entity gets the same
surrogate in every document, however it is punctuated or cased, and no two
entities share one. Where a text names somebody with a title, the same names
are also replaced without it.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weftgraph.llm.tables import let, read_table, settle, text_or_empty

# Titles that announce a name; they stay in the text and keep its gender.
TITLES = ("Mr Mrs Ms Miss Herr Herrn Frau Monsieur Madame Mme Mlle Señor Señora Señorita Sr Sra "
          "Господин Госпожа Dr Prof").split()

_TITLE = r"(?<!\p{L})(?:(?:" + "|".join(TITLES) + r")\.? )++"
_NAME = r"\p{Lu}(?:\p{L}|(?!['’]s(?!\p{L}))['’-](?=\p{L})){1,40}+"
_USER = r"[A-Za-z0-9._%+\u00C0-\u024F\u0370-\u052F-]"
# National phone numbers of 10 or 11 digits: with a leading zero in any groups, or
# grouped as in North America and Russia, China, Brazil and Mexico, or India.
_DATE = r"(?:0[1-9]|[12]\d|3[01])(?<mark>[ ./-])(?:0[1-9]|[12]\d|3[01])\k<mark>(?:19|20)\d\d(?!\d)"
_YEARS = r"\d{2,3}[ -](?:19|20)\d\d[ -](?:19|20)\d\d(?!\d)"
_NATIONAL = "|".join([
    rf"(?<!\d[/-])(?!{_DATE})0\d(?:(?:[ ./-](?=\d\d))?\d){{8,9}}",
    r"(?:[178][ .-])?\d{3}[ .-]\d{3}[ .-]\d{2}[ .-]?\d{2}",
    rf"(?!{_YEARS})(?:\d{{2,3}}[ -]\d{{4}}|\d{{2}}[ -]\d{{5}})[ -]\d{{4}}",
    r"[6-9]\d{4}[ -]\d{5}",
])
# Alternatives of the one detection pattern. Each word of a titled name is a match
# of its own. If another follows, the space between belongs to the match, so that
# the next one begins where it ends (\\G).
ENTITY = "|".join([
    rf"(?<!{_USER}){_USER}++@[\p{{L}}\p{{N}}-]++(?:\.[\p{{L}}\p{{N}}-]++)+",
    r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    r"(?<![\p{L}\p{N}+])(?:\+?\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?![\p{L}\p{N}])",
    r"(?<![\p{L}\p{N}+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?![\p{L}\p{N}])",
    rf"(?<![\p{{L}}\p{{N}}+])(?<!\d\.)(?:{_NATIONAL})(?![\p{{L}}\p{{N}}]|[.:]\d)",
    r"(?<![\p{L}\p{N}])\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])",
    r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])",
    rf"(?:{_TITLE}|\G(?<= )){_NAME}(?: (?={_NAME}))?",
])
# No entity is without one of these; most texts are ruled out by this short look.
HINT = "[@0-9]|(?=[" + "".join(sorted({t[0] for t in TITLES})) + "])(?:" + "|".join(TITLES) + ")[. ]"

# A character is replaced by one of its own class, which keeps script, case
# (restored later) and the look of the entity.
CLASSES = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "äöüéèêáíóúàâîôû", "ßçñ",
           "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")

_MAX_ROUNDS = 40


def _title_length(mention: Column) -> Column:
    return F.length(F.regexp_extract(mention, "^" + _TITLE, 0))


def _kind(mention: Column) -> Column:
    """What a mention is. Long numbers without the check digit of a card are
    order numbers, times and the like: ``other``, which stays in the text."""
    is_long = mention.rlike(r"^\d(?:[ -]?\d){12,18}$")
    return (F.when(mention.contains("@"), "email")
            .when(is_long & ~F.call_function("luhn_check", F.regexp_replace(mention, "[ -]", "")), "other")
            .when(mention.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "ip")
            .when(mention.rlike(r"^[A-Z]{2}\d{2}"), "iban")
            .when(mention.rlike(r"^[+(\d]"), "number")
            .otherwise("name"))


def _name(mention: Column) -> Column:
    return F.btrim(F.substring(mention, _title_length(mention) + 1, F.length(mention)))


def _pattern(mentions: Column) -> Column:
    """The detection pattern, extended by the names among a text's mentions."""
    names = F.array_distinct(F.transform(F.filter(mentions, lambda m: _kind(m) == "name"),
                                         lambda m: let(_name(m), lambda n: F.struct(F.length(n), n.alias("name")))))
    # The longest comes first, so a name is tried before its own parts.
    return let(names, lambda n: F.when(F.size(n) == 0, F.lit(ENTITY)).otherwise(F.concat(
        F.lit(ENTITY + r"|(?<![\p{L}\p{N}])(?=\p{Lu})(?iu:"), F.array_join(F.sort_array(n, asc=False)["name"], "|"),
        F.lit(r")(?![\p{L}\p{N}])"))))


def _entity(mention: Column) -> Column:
    """What a mention names, free of case, title and punctuation."""
    kind = _kind(mention)
    return (F.when(kind.isin("email", "ip"), F.lower(mention))
            .when(kind.isin("number", "iban"), F.lower(F.regexp_replace(mention, r"[^\p{L}\p{N}]", "")))
            .otherwise(F.lower(_name(mention))))


def _byte(digest: Column, at: Column) -> Column:
    """The byte at a position of a hex digest, which repeats when it ends."""
    return F.conv(F.substring(digest, (F.pmod(at, F.lit(64)) * 2 + 1).cast("int"), F.lit(2)), 16, 10).cast("int")


def _surrogate(kind: Column, entity: Column, key: str, attempt: int) -> Column:
    digest = F.sha2(F.concat_ws("\n", F.lit(key), kind, entity, F.lit(str(attempt))), 512)
    is_name = ~kind.isin("email", "ip", "iban", "number")

    def swapped(digest: Column) -> Column:
        def swap(char: Column, at: Column) -> Column:
            last_of_name = is_name & (at == F.length(entity) - 1)
            country = (kind == "iban") & (at < 2)
            choice = reduce(lambda rest, letters: F.when(F.contains(F.lit(letters), char), F.substring(
                F.lit(letters), F.pmod(_byte(digest, at), F.lit(len(letters))) + 1, F.lit(1))).otherwise(rest),
                CLASSES, char)
            return F.when(last_of_name | country, char).otherwise(choice)

        user = F.regexp_extract(entity, "^[^@]*", 0)
        letters = F.array_join(F.transform(F.split(F.when(kind == "email", user).otherwise(entity), ""), swap), "")
        spare = F.lit("x" * attempt)
        octets = F.array_join(F.transform(F.array(*[F.lit(i) for i in range(4)]),
                                          lambda i: (F.pmod(_byte(digest, i), F.lit(254)) + 1).cast("string")), ".")
        return (F.when(kind == "ip", octets)
                .when(kind == "email", F.concat(letters, spare, F.lit("@example.org")))
                .when(is_name, F.concat(F.substring(letters, F.lit(1), F.length(letters) - 1), spare,
                                        F.substring(letters, F.length(letters), F.lit(1))))
                .otherwise(letters))

    return let(digest, swapped)


def _woven(mention: Column, surrogate: Column) -> Column:
    """The surrogate's characters in the punctuation and case of the mention."""
    state = "struct<text: string, at: int>"

    def put(s: Column, char: Column) -> Column:
        new = F.substring(surrogate, s["at"], F.lit(1))
        new = F.when(char == F.lower(char), new).otherwise(F.upper(new))
        taken = char.rlike(r"[\p{L}\p{N}]")
        return F.struct(F.concat(s["text"], F.when(taken, new).otherwise(char)),
                        s["at"] + F.when(taken, 1).otherwise(0)).cast(state)

    return F.aggregate(F.split(mention, ""), F.struct(F.lit(""), F.lit(1)).cast(state), put)["text"]


def _rendered(mention: Column, surrogate: Column) -> Column:
    kind = _kind(mention)
    return (F.when(kind == "other", mention)
            .when(kind.isin("email", "ip"), surrogate)
            .when(kind.isin("number", "iban"), _woven(mention, surrogate))
            .otherwise(F.concat(F.substring(mention, F.lit(1), _title_length(mention)), F.initcap(surrogate),
                                F.when(mention.endswith(" "), " ").otherwise(""))))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One distinct surrogate for each distinct row of (kind, entity).

    A proposal counts if it is no entity of the data itself, was not given out
    before, and belongs to the smallest entity that drew it. The others draw
    again, so each round works on the few that collided in the last.
    """
    entities = settle(entities.distinct())
    taken = entities.select("kind", F.col("entity").alias("surrogate"))
    waiting, done = entities, None
    for attempt in range(_MAX_ROUNDS):
        drawn = waiting.withColumn("surrogate", _surrogate(F.col("kind"), F.col("entity"), key, attempt))
        won = settle(drawn.join(taken, ["kind", "surrogate"], "left_anti")
                     .groupBy("kind", "surrogate").agg(F.min("entity").alias("entity")))
        done = won if done is None else done.unionByName(won)
        taken = taken.unionByName(won.select("kind", "surrogate"))
        waiting = settle(waiting.join(won, ["kind", "entity"], "left_anti"))
        if waiting.isEmpty():
            return done
    raise ValueError(f"entities left without a free surrogate after {_MAX_ROUNDS} draws; their format is exhausted")


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", count_into: str = "n_entities") -> DataFrame:
    """``docs`` with surrogates in the text and the number of replaced mentions.

    Texts without entities, empty and null ones stay as they are (count 0).
    Other columns and repeated rows are kept; an existing column named like the
    count is replaced. Only rows with entities are shuffled, by their list of
    mentions, so copies are worked out once.
    """
    text = text_or_empty(text_col)
    has_any = text.rlike(HINT) & text.rlike(ENTITY)
    # One pattern finds the mentions and later cuts the text at them.
    found = (docs.where(has_any).withColumn("__mentions", F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)))
             .withColumn("__names", F.when(F.exists("__mentions", lambda m: _kind(m) == "name"), _pattern(F.col("__mentions"))))
             .withColumn("__mentions", F.when(F.col("__names").isNotNull(), F.regexp_extract_all(
                 text, F.col("__names"), F.lit(0))).otherwise(F.col("__mentions"))))
    signature = F.sha2(F.array_join("__mentions", "\n"), 256)
    lists = settle(found.select(signature.alias("__list"), "__mentions")
                   .groupBy("__list").agg(F.first("__mentions").alias("__mentions")))
    each = (lists.select("__list", F.posexplode("__mentions").alias("at", "mention"))
            .withColumns({"kind": _kind(F.col("mention")), "entity": _entity(F.col("mention"))}))
    given = assign_surrogates(each.select("kind", "entity").where("kind <> 'other'"), key)
    replaced = (each.join(given, ["kind", "entity"], "left")
                .withColumn("new", _rendered(F.col("mention"), F.col("surrogate")))
                .groupBy("__list").agg(F.sort_array(F.collect_list(F.struct("at", "new")))["new"].alias("__new"),
                                       F.count("surrogate").alias("__count")))
    parts = F.when(F.col("__names").isNotNull(), F.split(F.col(text_col), F.col("__names"), -1)).otherwise(
        F.split(F.col(text_col), ENTITY, -1))
    rebuilt = let(parts, lambda p: F.array_join(F.transform(
        p, lambda part, i: F.concat(part, F.coalesce(F.get(F.col("__new"), i), F.lit("")))), ""))
    with_any = found.withColumn("__list", signature).join(replaced, "__list").withColumn(text_col, rebuilt)
    columns = [c for c in docs.columns if c != count_into]
    return with_any.select(*columns, F.col("__count").alias(count_into)).unionByName(
        docs.where(~has_any).select(*columns, F.lit(0).cast("long").alias(count_into)))


def private_documents(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced.

    Who knows ``key`` can find out what a surrogate stands for by trying
    entities. Without one the run draws a key of its own and forgets it; give
    the same key to get the same surrogates again.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, key or secrets.token_hex(32))
