"""Proteins that samples make, by the annotation of a record that they are aligned with."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqmatch.functions.scoring import edit_distance

# The standard genetic code: amino acids of all codons, whose letters run through TCAG, the last one fastest.
CODON_LETTERS = "TCAG"
AMINO_ACIDS = "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"

# Letters and those of the opposite strand, in the same order.
STRAND, OPPOSITE = "ACGTURYKMBVDH", "TGCAAYRMKVBHD"

SPAN_TYPE = T.ArrayType(T.StructType([
    T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType()), T.StructField("reverse", T.BooleanType())]))
SPAN_ARROW = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("reverse", pa.bool_())]))
_PART = re.compile(r"(complement|join|order)\(|<?(\d+)(?:\.\.>?(\d+))?|(\))|(,)")


def spans(location: str | None) -> list[tuple[int, int, bool]] | None:
    """Parts of a feature location in reading order: first and last base from 1, and whether read backwards.

    Knows ``join``, ``order``, ``complement`` and open ends such as ``<1``.
    Parts that touch become one.  None for anything else, such as a location
    in another record.
    """
    levels: list[tuple[str, list]] = [("", [])]
    at, text = 0, location or ""
    while at < len(text):
        part = _PART.match(text, at)
        if part is None:
            return None
        at = part.end()
        if part[1]:
            levels.append((part[1], []))
        elif part[2]:
            levels[-1][1].append((int(part[2]), int(part[3] or part[2]), False))
        elif part[4]:
            if len(levels) == 1:
                return None
            kind, inner = levels.pop()
            levels[-1][1].extend([(a, b, not r) for a, b, r in reversed(inner)] if kind == "complement" else inner)
    found: list[tuple[int, int, bool]] = []
    for first, last, reverse in levels[0][1]:
        if found and found[-1][2] == reverse and (found[-1][0] == last + 1 if reverse else found[-1][1] + 1 == first):
            before = found.pop()
            first, last = min(first, before[0]), max(last, before[1])
        found.append((first, last, reverse))
    return found if found and len(levels) == 1 else None


@F.arrow_udf(SPAN_TYPE)
def location_spans(location: pa.Array) -> pa.Array:
    """Column form of :func:`spans`."""
    names = ("first", "last", "reverse")
    found = [spans(text) for text in location.to_pylist()]
    return pa.array([f and [dict(zip(names, s, strict=True)) for s in f] for f in found], type=SPAN_ARROW)


def coding_part(sequence: Column, edits: Column, places: Column, ref_length: Column) -> Column:
    """The letters of ``sequence`` that belong to the ``places`` of the record it is aligned with.

    ``edits`` turn the record's sequence into this one.  What is inserted
    before a place's first base or after its last is left out.
    """
    def moved(inserted_before: Column, deleted_upto: Column) -> Column:
        """How far the edits up to a place move what follows."""
        count = lambda keep: F.size(F.filter(edits, keep))
        return (count(lambda e: (e["insert_no"] > 0) & (e["position"] < inserted_before))
                - count(lambda e: (e["sample_base"] == "-") & (e["position"] <= deleted_upto)))

    def letters(place: Column) -> Column:
        last = F.least(place["last"], ref_length)
        start = place["first"] - 1 + moved(place["first"], place["first"] - 1)
        end = last + moved(last, last)
        text = F.substring(sequence, start + 1, F.greatest(end - start, F.lit(0)))
        return F.when(place["reverse"], F.translate(F.reverse(text), STRAND, OPPOSITE)).otherwise(text)

    return F.array_join(F.transform(places, letters), "")


def translate(coding: Column) -> Column:
    """Protein of a coding sequence by the standard genetic code.

    Codons with letters other than T, U, C, A and G give ``X``.  An incomplete
    last codon and the stops at the end are dropped; other stops are ``*``.
    """
    codons = [a + b + c for a in CODON_LETTERS for b in CODON_LETTERS for c in CODON_LETTERS]
    code = F.create_map(*[F.lit(x) for pair in zip(codons, AMINO_ACIDS, strict=True) for x in pair])
    triplets = F.regexp_extract_all(F.translate(coding, "U", "T"), F.lit("(?s)..."), F.lit(0))
    acids = F.transform(triplets, lambda t: F.coalesce(F.try_element_at(code, t), F.lit("X")))
    return F.regexp_replace(F.array_join(acids, ""), r"\*+$", "")


def sample_proteins(aligned: DataFrame) -> DataFrame:
    """One row per sample and coding feature of the record that the sample is aligned with.

    ``aligned`` has ``sample_id``, ``sequence``, ``edits``, the record's
    ``accession`` and ``record_length``, and ``features``: an array of
    ``location, gene, protein_id, places, translation``.  A place that can't
    be read gives a row without a protein.
    """
    each = aligned.select("*", F.inline("features"))
    coding = coding_part(F.col("sequence"), F.col("edits"), F.col("places"), F.col("record_length"))
    made = each.select("sample_id", "accession", "location", "gene", "protein_id", "translation",
                       translate(coding).alias("protein"))
    unread = F.length("protein") - F.length(F.replace("protein", F.lit("X"), F.lit("")))
    return made.select("sample_id", "accession", "location", "gene", "protein_id", "protein",
                       unread.cast("long").alias("n_unread"), edit_distance("protein", "translation").alias("distance"))
