"""Invented company names and email addresses, plus email normalisation.

Names are assembled from this module's own syllable and word lists with keyed
draws, so they are plausible, never copied from real firms, and identical under
any partitioning. Addresses use reserved example domains only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenantlab.functions import draws

# Syllables that form invented proper names (first half, second half).
NAME_HEADS = ["Ald", "Bren", "Cor", "Dun", "Ell", "Fen", "Gar", "Hal", "Ith", "Jor",
              "Kel", "Lor", "Mar", "Nor", "Orm", "Pell", "Quen", "Ros", "Sel", "Tarn",
              "Ul", "Vard", "Wes", "Yar"]
NAME_TAILS = ["a", "an", "brook", "by", "dale", "en", "ford", "gate", "holt", "ing",
              "is", "ley", "mere", "ner", "on", "ridge", "sa", "stead", "ton", "well"]
NAME_MIDDLES = ["ba", "be", "da", "de", "do", "fa", "ga", "ke", "la", "le",
                "li", "lo", "ma", "mi", "na", "no", "ra", "ri", "ta", "ve"]
# Trailing words of company names.
COMPANY_SUFFIXES = ["Labs", "Systems", "Group", "Ltd", "Inc.", "Software", "Cloud",
                    "Analytics", "Partners", "Works", "Digital", "Networks", "Co.",
                    "Solutions", "Studio", "Logistics"]
# Company name shapes and how often each is drawn.
COMPANY_TEMPLATES = ["root_suffix", "pair_suffix", "three_and", "ampersand", "the_root_suffix"]
COMPANY_TEMPLATE_WEIGHTS = [40, 25, 15, 10, 10]

# Invented given names for address local parts.
GIVEN_NAMES = ["ada", "bo", "cai", "dara", "eli", "fay", "gus", "hana", "ines", "jo",
               "kit", "lev", "mae", "nils", "odo", "pim", "quin", "remy", "sol", "tove",
               "uma", "vik", "wren", "yves"]
# Reserved example domains (RFC 2606 names).
EMAIL_DOMAINS = ["example.com", "example.org", "example.net", "mail.example", "inbox.example", "post.example"]

EMAIL_VALID_REGEX = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


def _pick(seed: int, tag: str, key, words: list[str], method: str = "md5") -> Column:
    idx = draws.uniform_int(seed, tag, key, 0, len(words), method)
    return F.element_at(F.array(*[F.lit(w) for w in words]), (idx + 1).cast("int"))


def _root(seed: int, tag: str, key, method: str = "md5") -> Column:
    return F.concat(_pick(seed, f"{tag}.head", key, NAME_HEADS, method),
                    _pick(seed, f"{tag}.middle1", key, NAME_MIDDLES, method),
                    _pick(seed, f"{tag}.middle2", key, NAME_MIDDLES, method),
                    _pick(seed, f"{tag}.tail", key, NAME_TAILS, method))


def company_name(seed: int, tag: str, key, method: str = "md5") -> Column:
    """Plausible invented company name (2 to 80 characters, not unique)."""
    r1 = _root(seed, f"{tag}.r1", key, method)
    r2 = _root(seed, f"{tag}.r2", key, method)
    r3 = _root(seed, f"{tag}.r3", key, method)
    suffix = _pick(seed, f"{tag}.suffix", key, COMPANY_SUFFIXES, method)
    shape = draws.weighted_choice(seed, f"{tag}.shape", key, COMPANY_TEMPLATES, COMPANY_TEMPLATE_WEIGHTS, method)
    return (
        F.when(shape == "root_suffix", F.concat_ws(" ", r1, suffix))
        .when(shape == "pair_suffix", F.concat(r1, F.lit("-"), r2, F.lit(" "), suffix))
        .when(shape == "three_and", F.concat(r1, F.lit(", "), r2, F.lit(" and "), r3))
        .when(shape == "ampersand", F.concat(r1, F.lit(" & "), r2))
        .otherwise(F.concat(F.lit("The "), r1, F.lit(" "), suffix))
    )


def email_address(seed: int, tag: str, key, method: str = "md5") -> Column:
    """Well-formed invented lower-case address on a reserved example domain."""
    given = _pick(seed, f"{tag}.given", key, GIVEN_NAMES, method)
    family = F.lower(_root(seed, f"{tag}.family", key, method))
    sep = _pick(seed, f"{tag}.sep", key, [".", "_", ""], method)
    number = draws.uniform_int(seed, f"{tag}.num", key, 0, 100, method)
    with_number = draws.bernoulli(seed, f"{tag}.hasnum", key, 0.3, method)
    local = F.concat(given, sep, family, F.when(with_number, number.cast("string")).otherwise(F.lit("")))
    own_domain = F.concat(F.lower(_root(seed, f"{tag}.org", key, method)), F.lit(".example"))
    domain = F.when(draws.bernoulli(seed, f"{tag}.owndomain", key, 0.25, method), own_domain).otherwise(
        _pick(seed, f"{tag}.domain", key, EMAIL_DOMAINS, method)
    )
    return F.concat(local, F.lit("@"), domain)


def strip_blanks(text) -> Column:
    """Text with leading and trailing white space removed (inner text unchanged)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(t, r"^\s+|\s+$", "")


def email_norm(email) -> Column:
    """Address with surrounding white space removed, lower-cased."""
    return F.lower(strip_blanks(email))


def email_valid(norm) -> Column:
    """One @, non-empty local part, no white space, and a domain holding a dot
    that is neither its first nor its last character. Never null."""
    n = F.col(norm) if isinstance(norm, str) else norm
    return F.coalesce(n.rlike(EMAIL_VALID_REGEX), F.lit(False))
