"""Decoding of relation texts stored as Python literals or JSON.

Session and playlist relations are stored as text, mostly in Python literal style (single
quotes, ``None``, ``True``, ``False``) and otherwise as JSON. The text is taken apart into quoted
strings and what stands between them, each part is rewritten to JSON, and the whole is parsed by
``from_json`` without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.binding import let
from encore.functions.jsontext import last_values

RELATIONS_SCHEMA = (
    "struct<subjects: array<map<string,string>>, objects: array<map<string,string>>>"
)
_CHECKED_SCHEMA = f"struct<relations: {RELATIONS_SCHEMA}, end: string, _corrupt_record: string>"
_MAP_SCHEMA = "struct<relations: map<string,string>, end: string, _corrupt_record: string>"
_LIST_SCHEMA = "array<map<string,string>>"
_PLAIN_SCHEMA = ("struct<relations: struct<subjects: array<struct<type: string, id: bigint>>, objects: array<struct<"
                 "type: string, id: bigint, playtime: double, playratio: double>>>, end: string, _corrupt_record: string>")

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

# Python constants and their JSON spelling.
_PY_CONSTANTS = (("None", "null"), ("True", "true"), ("False", "false"))
# A quoted string in either kind of quotes, the text between two strings, or a quote without its end.
_PIECE = r"""(?s)'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^'"]++|['"]"""
_NUMBER = r"(?<![\w.+-])([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)(?![\w.])"
# The characters that a number can start with, inside a character class.
_NUMBER_STARTS = "0-9.+-"
# Stands for an escaped backslash while other escapes are rewritten; a private-use character.
_BACKSLASH = "\uf8f0"


def python_literal_to_json(text: Column) -> Column:
    """Rewrite a Python literal, or JSON, to JSON in which every number is a string.

    Constants and numbers are rewritten only between quoted strings, and escapes only inside
    them. As strings, numbers keep the digits they were written with. Texts with one kind of
    quotes and no escapes, nearly all, are not taken apart for it.
    """
    pieces = F.transform(F.regexp_extract_all(text, F.lit(_PIECE), F.lit(0)), _json_piece)
    return (F.when(~text.contains("\\") & ~text.contains('"'), F.replace(_json_outside(text, "'"), F.lit("'"), F.lit('"')))
            .when(~text.contains("\\") & ~text.contains("'"), _json_outside(text, '"'))
            .otherwise(F.array_join(pieces, "")))


def _json_outside(text: Column, quote: str) -> Column:
    """``_json_values`` of what stands outside strings in ``quote``, in a text without escapes or other quotes."""

    def rewritten(t: Column, found: str, starts: str, by: str) -> Column:
        # each match begins where the last one ended and passes over whole strings, so it never begins inside one
        before = rf"\G((?:{quote}[^{quote}]*+{quote}|[^{quote}{starts}]++|(?!{found.replace('([+', '(?:[+')})[^{quote}])*+)"
        return F.regexp_replace(t, before + found, by)

    out = rewritten(text, _NUMBER, _NUMBER_STARTS, '$1"$2"')
    for py, js in _PY_CONSTANTS:
        out = F.when(text.contains(py), rewritten(out, rf"\b{py}\b", py[0], f"$1{js}")).otherwise(out)
    return out


def _json_piece(piece: Column) -> Column:
    quoted = (F.length(piece) > 1) & F.left(piece, F.lit(1)).isin("'", '"')
    body = F.substring(piece, F.lit(2), F.length(piece) - 2)
    return F.when(quoted, F.concat(F.lit('"'), _json_string(body), F.lit('"'))).otherwise(_json_values(piece))


def _json_string(body: Column) -> Column:
    plain = F.replace(body, F.lit("\\\\"), F.lit(_BACKSLASH))
    plain = F.regexp_replace(plain, r"\\x([0-9a-fA-F]{2})", r"\\u00$1")
    plain = F.replace(F.replace(plain, F.lit("\\'"), F.lit("'")), F.lit('\\"'), F.lit('"'))
    plain = F.replace(F.replace(plain, F.lit('"'), F.lit('\\"')), F.lit(_BACKSLASH), F.lit("\\\\"))
    return F.when(body.contains("\\") | body.contains('"'), plain).otherwise(body)


def _json_values(between: Column) -> Column:
    out = F.when(between.rlike("[0-9]"), F.regexp_replace(between, _NUMBER, '"$1"')).otherwise(between)
    for py, js in _PY_CONSTANTS:
        out = F.when(between.contains(py), F.regexp_replace(out, rf"\b{py}\b", js)).otherwise(out)
    return out


def _enclosed(text: Column) -> Column:
    """A JSON text inside an object: Spark stops reading after the first value, but in an object text after it is an error."""
    return F.concat(F.lit('{"relations": '), text, F.lit(', "end": "end"}'))


def _is_complete(parsed: Column) -> Column:
    return F.coalesce(parsed["_corrupt_record"].isNull() & (parsed["end"] == "end") & parsed["relations"].isNotNull(), F.lit(False))


def plain_relations(text: Column) -> Column:
    """struct(subjects, objects) of a text that writes its numbers as numbers and leaves out what is missing.

    Most texts do, and are read several times faster this way. The subjects have ``type`` and ``id``,
    the objects also ``playtime`` and ``playratio``; a NULL is a missing key. For any other text, valid
    or not, the result is NULL, and ``decoded_relations`` has to read it.
    """
    plain = ~text.contains("\\") & ~text.contains("None") & ~text.contains("null")
    parsed = F.from_json(_enclosed(text), _PLAIN_SCHEMA, _JSON_OPTIONS)
    return F.when(plain, let(parsed, lambda s: F.when(_is_complete(s), s["relations"])))


def decoded_relations(text: Column) -> Column:
    """struct(valid, subjects, objects) of a relations text, parsing it once.

    The text is parsed into the two lists directly; only when that parse reports a corrupt
    record (bad syntax, or a list of the wrong shape) is it parsed again as a plain mapping,
    so that a mapping whose lists are malformed is still valid, with those lists NULL.
    """

    def from_text(t: Column) -> Column:
        whole = _enclosed(t)

        def from_struct(s: Column) -> Column:
            def from_map(m: Column) -> Column:
                def listed(key: str) -> Column:
                    return F.from_json(F.try_element_at(m["relations"], F.lit(key)), _LIST_SCHEMA, _JSON_OPTIONS)

                return F.struct(_is_complete(m).alias("valid"), F.when(_is_complete(m), listed("subjects")).alias("subjects"),
                                F.when(_is_complete(m), listed("objects")).alias("objects"))

            return F.when(_is_complete(s), F.struct(F.lit(True).alias("valid"), s["relations"]["subjects"].alias("subjects"),
                                                s["relations"]["objects"].alias("objects"))).otherwise(
                let(F.from_json(whole, _MAP_SCHEMA, _JSON_OPTIONS), from_map))

        return let(F.from_json(whole, _CHECKED_SCHEMA, _JSON_OPTIONS), from_struct)

    def once(r: Column) -> Column:
        return F.struct(r["valid"].alias("valid"), F.transform(r["subjects"], last_values).alias("subjects"),
                        F.transform(r["objects"], last_values).alias("objects"))

    return let(let(python_literal_to_json(text), from_text), once)
