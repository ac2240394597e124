"""Access-list letters and their privilege names.

Access items read ``grantee=letters/grantor``; an empty grantee means PUBLIC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Privilege letter -> privilege name, as used in access lists.
PRIVILEGE_LETTERS = {
    "r": "SELECT",
    "a": "INSERT",
    "w": "UPDATE",
    "d": "DELETE",
    "C": "CREATE",
    "U": "USAGE",
    "R": "CREATEROLE",
    "B": "CREATEDB",
    "N": "CREATECLUSTER",
    "P": "CREATENETWORKPOLICY",
}

PUBLIC = "PUBLIC"


def letter_map() -> Column:
    return F.create_map(*[x for k, v in PRIVILEGE_LETTERS.items() for x in (F.lit(k), F.lit(v))])


def letters(text: Column) -> Column:
    """The letters of a privilege string, in order."""
    return F.filter(F.split(text, ""), lambda s: s != F.lit(""))


def privilege_names(text: Column) -> Column:
    """Privilege names for the known letters of ``text``, in letter order."""
    m = letter_map()
    return F.filter(F.transform(letters(text), lambda s: F.try_element_at(m, s)), lambda n: n.isNotNull())


def unknown_letters(text: Column) -> Column:
    m = letter_map()
    return F.filter(letters(text), lambda s: F.try_element_at(m, s).isNull())


def parse_acl_item(item: Column) -> Column:
    """Parse ``grantee=letters/grantor`` into a struct (grantee, grantor, privileges, error).

    An empty grantee is PUBLIC.  A malformed item (no ``=`` or no ``/``) or one
    with unknown letters gets a non-null ``error``; its privileges hold the
    known letters only, and an item without ``=`` has no grantee.
    """
    has_eq = F.instr(item, "=") > 0
    has_slash = F.instr(item, "/") > 0
    raw_grantee = F.when(has_eq, F.substring_index(item, "=", 1))
    grantee = F.when(raw_grantee == "", F.lit(PUBLIC)).otherwise(raw_grantee)
    after_eq = F.when(has_eq, F.regexp_extract(item, r"^[^=]*=((?s).*)$", 1))
    letters_text = F.when(has_slash, F.substring_index(after_eq, "/", 1)).otherwise(after_eq)
    grantor = F.when(has_slash, F.substring_index(item, "/", -1))
    bad_letters = unknown_letters(F.coalesce(letters_text, F.lit("")))
    error = (
        F.when(~has_eq, F.lit("missing '='"))
        .when(~has_slash, F.lit("missing '/'"))
        .when(F.size(bad_letters) > 0, F.concat(F.lit("unknown privilege letters: "), F.array_join(bad_letters, "")))
    )
    return F.struct(
        grantee.alias("grantee"),
        grantor.alias("grantor"),
        privilege_names(F.coalesce(letters_text, F.lit(""))).alias("privileges"),
        error.alias("error"),
    )
