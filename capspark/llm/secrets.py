"""Secrets in texts: passwords, access keys and other strings too random to be words."""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds with a fixed form, in the order in which equal starts are listed: pattern, and the group and length that count.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Randomness is judged by so many characters in a row.
WINDOW = 20
#: Runs of at least 20 characters of keys and tokens.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "entropy")
#: Known forms that look random but aren't secret: numbers and dates, identifiers in the 8-4-4-4-12 form, words of the
#: letters a to f joined by dashes with at most a short number.  No group repeats without a limit in any pattern here: Java
#: would go one call deeper each time, and a long text would end the JVM.
ALLOWED = (r"^[0-9+/_=-]+$", r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$", r"^[A-Fa-f-]*+[0-9]{0,4}(-[A-Fa-f-]*+)?$")
#: Strings of this class hold too few letters to tell words by; 20 random characters have at least so many bits of entropy.
HEXADECIMAL, HEXADECIMAL_BITS = r"^[0-9A-Fa-f-]+$", 3.0
#: Other classes, by 20 characters in a row: the entropy in bits that 99 % of random ones reach, and the largest share of
#: neighbours that are usual in words.  Of the latter, 98 % of random ones have less.  Letters of one case alone are mostly
#: words, so they must look less like any.
CLASSES = (("[a-z].*[A-Z]|[A-Z].*[a-z]", 3.5, 0.4), ("[A-Za-z].*[0-9]|[0-9].*[A-Za-z]", 3.25, 0.4), ("[A-Za-z]", 3.25, 0.3))
#: Places where two letters begin that often stand together in words of European languages, and where any two neighbours
#: begin that aren't both digits.
USUAL = (r"(?=[a-z]{2}|[A-Z]{2}|[A-Z][a-z])(?i)(?=a[bcdgiklmnrstu]|b[aeil]|c[aehiot]|d[aeiou]|e[acdfgiklmnprstx]|f[io]|g[eu]|h[aeo]"
         r"|i[abcdefgklmnorstv]|k[aeo]|l[aeilotu]|m[aeiops]|n[acdegiostuv]|o[cdlmnprstu]|p[aelor]|qu|r[adegimostu]|s[aceiopstu]"
         r"|t[aehiorstu]|u[eilmnrst]|v[aei]|xt|ze)")
NEIGHBOURS = r"(?=[A-Za-z0-9]{2})(?![0-9]{2})"
#: Matches gone through at a time: lists grow by copying, so a long one is put together from short ones.
_BLOCK = 256


def _found(text: str, pattern: str, kind: int, holds: str) -> str:
    """SQL for the spans of ``pattern`` as an array of (start, kind, end, match), in code points.

    What lies between the matches is split off, and lengths of both add up to positions.  ``holds`` tests match ``m``
    number ``i``.
    """
    quoted = pattern.replace("\\", "\\\\").replace("'", "\\'")
    step = f"""struct(a.at + length(x.p[i]) + length(x.m[i]) as at,
        if({holds.replace('m[i]', 'x.m[i]')}, concat(a.found, array(struct(a.at + length(x.p[i]) as start, {kind} as kind, a.at + length(x.p[i]) + length(x.m[i]) as end, x.m[i] as match))), a.found) as found)"""
    nothing = "cast(array() as array<struct<start: int, kind: int, end: int, match: string>>)"
    return f"""case when {text} rlike '{quoted}' then aggregate(
        array(struct(regexp_extract_all({text}, '{quoted}', 0) as m, split({text}, '{quoted}', -1) as p)), {nothing},
        (none, x) -> aggregate(sequence(0, (size(x.m) - 1) div {_BLOCK}), struct(0 as at, array({nothing}) as blocks),
            (b, k) -> aggregate(sequence(k * {_BLOCK}, least(size(x.m), k * {_BLOCK} + {_BLOCK}) - 1), struct(b.at as at, {nothing} as found),
                (a, i) -> {step}, a -> struct(a.at as at, concat(b.blocks, array(a.found)) as blocks)), b -> flatten(b.blocks)))
        else {nothing} end"""


#: What the n-th copy of a character adds to the sum of n log2 n over the counts of a window.
_GAINS = "array({})".format(", ".join(f"{n * log2(n) - (n and (n - 1) * log2(max(n - 1, 1)))!r}D" for n in range(1, WINDOW + 1)))
#: The entropy in bits of the window behind the current place, whose sum is ``a.weight``.
ENTROPY = f"({log2(WINDOW)!r}D - a.weight / {WINDOW})"


def _some_window(word: str, bits: float, holds: Callable[[str], str]) -> str:
    """SQL for whether any window, so many characters in a row of ``word``, has ``bits`` of entropy and ``holds`` is true of it.

    Fewer than 2 ** ``bits`` different characters can't have that much.  ``holds`` may compare ``ENTROPY``.  As the window moves, only the counts of the character that leaves and of the one
    that enters change, so each step costs the same.  Long strings are gone through in pieces that overlap.
    """
    piece = f"(.{{1,1000}})(?=(.{{0,{WINDOW - 1}}}))"
    pieces = f"zip_with(regexp_extract_all({word}, '{piece}', 1), regexp_extract_all({word}, '{piece}', 2), (a, b) -> concat(a, b))"
    window, full = f"substr(p, greatest(i - {WINDOW - 1}, 1), least(i, {WINDOW}))", f"i >= {WINDOW}"
    first, new = f"substr(p, i - {WINDOW - 1}, 1)", "substr(p, i + 1, 1)"

    def copies(letter: str) -> str:
        return f"(length({window}) - length(replace({window}, {letter}, '')))"

    left = f"if({full}, element_at({_GAINS}, {copies(first)}), 0D)"
    entered = f"if(i < length(p), element_at({_GAINS}, {copies(new)} + if({full} and {first} = {new}, 0, 1)), 0D)"
    return f"""size(array_distinct(regexp_extract_all({word}, '.', 0))) >= {2 ** bits} and exists({pieces}, p -> aggregate(sequence(0, length(p)), struct(0D as weight, false as found),
        (a, i) -> if(a.found, a, struct(a.weight - {left} + {entered} as weight, {full} and {ENTROPY} >= {bits}D and {holds(window)} as found)), a -> a.found))"""


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: all secrets of ``text`` by place, as an array of (start, kind, end).

    Places are code points, ``end`` exclusive; ``kind`` is one of ``KINDS``.  Null and empty texts have none.  Every row
    stays, repeated ones too, and other columns are carried along; one named ``secrets`` is replaced.

    Kinds with a fixed form may overlap one another.  A random string counts where it overlaps none of those, has no
    allowed form, and 20 characters of it in a row have the entropy of their character class and don't look like words.
    """
    quoted = lambda pattern: pattern.replace("\\", "\\\\").replace("'", "\\'")
    grouped = f"length(regexp_extract(m[i], '{quoted(ASSIGN)}', 2)) >= 6"
    fixed = f"concat({_found('_text', ASSIGN, 0, grouped)}, {_found('_text', ACCESS, 1, 'true')}, {_found('_text', HEX, 2, 'true')})"
    allowed = " or ".join(f"s.match rlike '{quoted(form)}'" for form in ALLOWED)

    def unusual(w: str) -> str:
        return "case " + " ".join(
            f"when {w} rlike '{form}' then {ENTROPY} >= {bits}D and regexp_count({w}, '{USUAL}') <= {most}D * regexp_count({w}, '{NEIGHBOURS}')"
            for form, bits, most in CLASSES) + " else false end"

    random = f"""filter(_strings, s -> not exists(_fixed, f -> f.start < s.end and s.start < f.end) and not ({allowed})
        and if(s.match rlike '{HEXADECIMAL}', {_some_window('s.match', HEXADECIMAL_BITS, lambda w: 'true')}, {_some_window('s.match', min(bits for _, bits, _ in CLASSES), unusual)}))"""
    named = "element_at(array({}), s.kind + 1)".format(", ".join(f"'{k}'" for k in KINDS))
    return (docs.withColumn("_text", F.coalesce(F.col("text").cast("string"), F.lit("")))
            .withColumn("_fixed", F.expr(fixed)).withColumn("_strings", F.expr(_found("_text", CANDIDATE, 3, "true")))
            .withColumn("secrets", F.expr(f"transform(array_sort(concat(_fixed, {random})), s -> struct(s.start as start, {named} as kind, s.end as end))"))
            .drop("_text", "_fixed", "_strings"))


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by its kind in brackets, overlapping ones by that of the first."""
    # The list is handed in once: named inside, it could be searched for again at every step.
    hidden = f"""aggregate(array(_found.secrets), text, (whole, x) -> aggregate(sequence(0, (size(x) - 1) div {_BLOCK}), struct(0 as at, whole as rest, cast(array() as array<string>) as blocks),
        (b, k) -> aggregate(slice(x, k * {_BLOCK} + 1, {_BLOCK}), struct('' as text, b.at as at),
            (a, s) -> if(s.start < a.at, struct(a.text as text, greatest(a.at, s.end) as at),
                         struct(concat(a.text, substr(b.rest, a.at - b.at + 1, s.start - a.at), '[', s.kind, ']') as text, s.end as at)),
            a -> struct(a.at as at, substr(b.rest, a.at - b.at + 1) as rest, concat(b.blocks, array(a.text)) as blocks)),
        b -> concat(array_join(b.blocks, ''), b.rest)))"""
    names = docs.columns
    found = find_secrets(docs.select(F.struct(*names).alias("_row"), "text")).select("_row", F.struct("secrets").alias("_found"))
    found = found.select("_row.*", "_found")
    return found.withColumn("text", F.expr(hidden)).select(names)
