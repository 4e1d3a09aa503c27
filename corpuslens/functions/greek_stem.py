"""Greek stemming: the Snowball Greek stemmer (after Ntais' rule set) as a
per-word function.

The stemmer strips inflectional and some derivational suffixes from the
end of a word, one rule group after another. Many groups carry exception
lists: after the suffix is removed, a remaining stem that equals (or ends
with) a listed form gets part of the suffix back, so that short or
irregular roots keep their identity.

Input words are expected in the normal form of the term stream (lower
case, accents removed, final sigma written 'σ'); :func:`stem` applies the
stemmer's own case and accent folding first, so other spellings work too.
Words with letters outside the Greek alphabet are returned unchanged.

The Spark side calls this through a vectorised UDF over already counted
``(key, term)`` rows (see ``operators.terms.stemmed_counts``), never per
occurrence.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Vowels, and vowels without upsilon, as the rules test them.
VOWELS = frozenset("αεηιουω")
VOWELS_NO_UPSILON = frozenset("αεηιοω")


class _Suffixes:
    """A suffix list indexed by length: the longest suffix of a word is
    found with one set lookup per distinct suffix length."""

    __slots__ = ("words", "lengths", "by_length")

    def __init__(self, words):
        words = set(words)
        self.words = tuple(words)
        self.lengths = sorted({len(w) for w in words}, reverse=True)
        self.by_length = {n: frozenset(w for w in words if len(w) == n) for n in self.lengths}

    def longest(self, word: str) -> str | None:
        # Most words match none of a group's suffixes: one C-level test.
        if not word.endswith(self.words):
            return None
        size = len(word)
        for n in self.lengths:
            if n <= size and word[size - n:] in self.by_length[n]:
                return word[size - n:]
        return None


def _longest(word: str, suffixes: _Suffixes) -> str | None:
    return suffixes.longest(word)


def _by_length(*words: str) -> _Suffixes:
    return _Suffixes(words)


# Step 1: irregular nouns whose whole inflected ending is replaced by a
# fixed stem (suffix form -> stem ending).
IRREGULAR_ENDINGS = {
    "φαγια": "φα", "φαγιου": "φα", "φαγιων": "φα",
    "σκαγια": "σκα", "σκαγιου": "σκα", "σκαγιων": "σκα",
    "ολογιου": "ολο", "ολογια": "ολο", "ολογιων": "ολο",
    "σογιου": "σο", "σογια": "σο", "σογιων": "σο",
    "τατογια": "τατο", "τατογιου": "τατο", "τατογιων": "τατο",
    "κρεασ": "κρε", "κρεατοσ": "κρε", "κρεατα": "κρε", "κρεατων": "κρε",
    "περασ": "περ", "περατοσ": "περ", "περατη": "περ", "περατα": "περ", "περατων": "περ",
    "τερασ": "τερ", "τερατοσ": "τερ", "τερατα": "τερ", "τερατων": "τερ",
    "φωσ": "φω", "φωτοσ": "φω", "φωτα": "φω", "φωτων": "φω",
    "καθεστωσ": "καθεστ", "καθεστωτοσ": "καθεστ", "καθεστωτα": "καθεστ", "καθεστωτων": "καθεστ",
    "γεγονοσ": "γεγον", "γεγονοτοσ": "γεγον", "γεγονοτα": "γεγον", "γεγονοτων": "γεγον",
}
_IRREGULAR = _by_length(*IRREGULAR_ENDINGS)


class _Rule:
    """One suffix group: remove the longest listed suffix, then restore
    ``restore`` when the rest equals a word of ``whole`` or ends with one of
    ``tail`` (or, with ``vowels``, ends with one of those letters)."""

    __slots__ = ("suffixes", "restore", "whole", "tail", "vowels", "clears")

    def __init__(self, suffixes, restore="", whole=(), tail=(), vowels=None, clears=True):
        self.suffixes = _by_length(*suffixes)
        self.restore = restore
        self.whole = frozenset(whole)
        self.tail = _by_length(*tail)
        self.vowels = vowels
        self.clears = clears

    def restores(self, rest: str) -> bool:
        if rest in self.whole:
            return True
        if self.vowels is not None and rest and rest[-1] in self.vowels:
            return True
        return _longest(rest, self.tail) is not None


def _cut(word: str, suffixes: _Suffixes) -> str | None:
    s = _longest(word, suffixes)
    return None if s is None else word[: len(word) - len(s)]


# Steps s1 to s10: derivational endings (-ιζω, -ωθηκα, -ισα, -ισω, -ιστος,
# -ισμος, -ακι, -ιτσα, -ιδιο, -ισκος) with the roots that keep part of them.
IZ_ENDINGS = ("ιζα", "ιζεσ", "ιζε", "ιζαμε", "ιζατε", "ιζαν", "ιζανε", "ιζω", "ιζεισ", "ιζει",
              "ιζουμε", "ιζετε", "ιζουν", "ιζουνε")
IZ_KEEP_I = ("αναμπα", "εμπα", "επα", "ξαναπα", "πα", "περιπα", "αθρο", "συναθρο", "δανε")
IZ_KEEP_IZ = ("μαρκ", "κορν", "αμπαρ", "αρρ", "βαθυρι", "βαρκ", "β", "βολβορ", "γκρ", "γλυκορ",
              "γλυκυρ", "ιμπ", "λ", "λου", "μαρ", "μ", "πρ", "μπρ", "πολυρ", "π", "ρ", "πιπερορ")

OTHIK_ENDINGS = ("ωθηκα", "ωθηκεσ", "ωθηκε", "ωθηκαμε", "ωθηκατε", "ωθηκαν", "ωθηκανε")
OTHIK_KEEP_ON = ("αλ", "βι", "εν", "υψ", "λι", "ζω", "σ", "χ")

ISA_ENDINGS = ("ισα", "ισεσ", "ισε", "ισαμε", "ισατε", "ισαν", "ισανε")
ISA_KEEP_I = ("αναμπα", "αθρο", "εμπα", "εσε", "εσωκλε", "επα", "ξαναπα", "επε", "περιπα",
              "συναθρο", "δανε", "κλε", "χαρτοπα", "εξαρχα", "μετεπε", "αποκλε", "απεκλε",
              "εκλε", "πε")
ISA_KEEP_IS = ("αν", "αφ", "γε", "γιγαντοαφ", "γκε", "δημοκρατ", "κομ", "γκ", "μ", "π",
               "πουκαμ", "ολο", "λαρ")

ISO_ENDINGS = ("ισω", "ισεισ", "ισει", "ισουμε", "ισετε", "ισουν", "ισουνε")
ISO_KEEP_I = ("αναμπα", "εμπα", "εσε", "εσωκλε", "επα", "ξαναπα", "επε", "περιπα", "συναθρο",
              "δανε", "κλε", "χαρτοπα", "εξαρχα", "μετεπε", "αποκλε", "απεκλε", "εκλε", "πε")

IST_ENDINGS = ("ιστοσ", "ιστου", "ιστο", "ιστε", "ιστοι", "ιστων", "ιστουσ", "ιστη", "ιστησ",
               "ιστα", "ιστεσ")
IST_KEEP_I = ("δανε", "συναθρο", "κλε", "σε", "εσωκλε", "ασε", "πλε")
IST_KEEP_IST = ("μ", "π", "απ", "αρ", "ηδ", "κτ", "σκ", "σχ", "υψ", "φα", "χρ", "χτ", "ακτ",
                "αορ", "ασχ", "ατα", "αχν", "αχτ", "γεμ", "γυρ", "εμπ", "ευπ", "εχθ", "ηφα",
                "καθ", "κακ", "κυλ", "λυγ", "μακ", "μεγ", "ταχ", "φιλ", "χωρ")

ISM_ENDINGS = ("ισμο", "ισμοι", "ισμοσ", "ισμου", "ισμουσ", "ισμων")
ISM_KEEP_ISM = ("σε", "μετασε", "μικροσε", "εγκλε", "αποκλε")
ISM_KEEP_I = ("δανε", "αντιδανε")
# Stem endings shortened after -ισμος (ending -> replacement).
ISM_SHORTEN = {
    "αγνωστικ": "αγνωστ", "ατομικ": "ατομ", "γνωστικ": "γνωστ", "εθνικ": "εθν",
    "εκλεκτικ": "εκλεκτ", "σκεπτικ": "σκεπτ", "τοπικ": "τοπ", "αλεξανδριν": "αλεξανδρ",
    "βυζαντιν": "βυζαντ", "θεατριν": "θεατρ",
}
_ISM_SHORTEN = _by_length(*ISM_SHORTEN)

ARAK_ENDINGS = ("αρακι", "αρακια", "ουδακι", "ουδακια")
ARAK_KEEP_ARAK = ("σ", "χ")

AK_ENDINGS = ("ακι", "ακια", "ιτσα", "ιτσασ", "ιτσεσ", "ιτσων", "αρακι", "αρακια")
AK_KEEP_AK = ("βαμβ", "βρ", "καιμ", "κον", "κορ", "λαβρ", "λουλ", "μερ", "μουστ", "ναγκασ", "πλ",
              "ρ", "ρυ", "σ", "σκ", "σοκ", "σπαν", "τζ", "φαρμ", "χ", "καπακ", "αλισφ", "αμβρ",
              "ανθρ", "κ", "φυλ", "κατραπ", "κλιμ", "μαλ", "σλοβ", "φ", "σφ", "τσεχοσλοβ")
AK_KEEP_ITS = ("β", "βαλ", "γιαν", "γλ", "ζ", "ηγουμεν", "καρδ", "κον", "μακρυν", "νυφ", "πατερ",
               "π", "σκ", "τοσ", "τριπολ")

IDI_ENDINGS = ("ιδιο", "ιδια", "ιδιων")
IDI_KEEP_ID_WHOLE = ("αιφν", "ιρ", "ολο", "ψαλ")
IDI_KEEP_ID_TAIL = ("ε", "παιχν")

ISK_ENDINGS = ("ισκοσ", "ισκου", "ισκο", "ισκε")
ISK_KEEP_ISK = ("δ", "ιβ", "μην", "ρ", "φραγκ", "λυκ", "οβελ")

# Steps 2a to 2d: -αδες, -εδες, -ουδες, -εως.
AD_RULE = _Rule(("αδεσ", "αδων"), clears=False)
AD_KEEP = ("οκ", "μαμ", "μαν", "μπαμπ", "πατερ", "γιαγι", "νταντ", "κυρ", "θει", "πεθερ",
           "μουσαμ", "καπλαμ", "παρ", "ψαρ", "τζουρ", "ταμπουρ", "γαλατ", "φαφλατ")
ED_RULE = _Rule(("εδεσ", "εδων"), "εδ",
                tail=("οπ", "ιπ", "εμπ", "υπ", "γηπ", "δαπ", "κρασπ", "μιλ"), clears=False)
OUD_RULE = _Rule(("ουδεσ", "ουδων"), "ουδ",
                 tail=("αρκ", "καλιακ", "πεταλ", "λιχ", "πλεξ", "σκ", "σ", "φλ", "φρ", "βελ",
                       "λουλ", "χν", "σπ", "τραγ", "φε"), clears=False)
EOS_RULE = _Rule(("εωσ", "εων"), "ε", whole=("θ", "δ", "ελ", "γαλ", "ν", "π", "ιδ", "παρ"))

# Steps 3 and 4: -ια and -ικος.
IA_RULE = _Rule(("ια", "ιου", "ιων"), "ι", vowels=VOWELS)
IK_RULE = _Rule(("ικα", "ικο", "ικου", "ικων"), "ικ", vowels=VOWELS,
                whole=("αλ", "αδ", "ενδ", "αμαν", "αμμοχαλ", "ηθ", "ανηθ", "αντιδ", "φυσ", "βρωμ",
                       "γερ", "εξωδ", "καλπ", "καλλιν", "καταδ", "μουλ", "μπαν", "μπαγιατ",
                       "μπολ", "μποσ", "νιτ", "ξικ", "συνομηλ", "πετσ", "πιτσ", "πικαντ",
                       "πλιατσ", "ποστελν", "πρωτοδ", "σερτ", "συναδ", "τσαμ", "υποδ", "φιλον",
                       "φυλοδ", "χασ"))

# Step 5a: verb endings in -αμε.
AME_PRE = _by_length("αγαμε", "ησαμε", "ουσαμε", "ηκαμε", "ηθηκαμε")
AME_RULE = _Rule(("αμε",), "αμ",
                 whole=("αναπ", "αποθ", "αποκ", "αποστ", "βουβ", "ξεθ", "ουλ", "πεθ", "πικρ",
                        "ποτ", "σιχ", "χ"))

# Step 5b: -ανε.
ANE_PRE = _by_length("αγανε", "ησανε", "ουσανε", "ιοντανε", "ιοτανε", "ιουντανε", "οντανε",
                     "οτανε", "ουντανε", "ηκανε", "ηθηκανε")
ANE_PRE_KEEP = ("τρ", "τσ")
ANE_RULE = _Rule(("ανε",), "αν", vowels=VOWELS_NO_UPSILON,
                 whole=("βετερ", "βουλκ", "βραχμ", "γ", "δραδουμ", "θ", "καλπουζ", "καστελ",
                        "κορμορ", "λαοπλ", "μωαμεθ", "μ", "μουσουλμ", "ν", "ουλ", "π", "πελεκ",
                        "πλ", "πολισ", "πορτολ", "σαρακατσ", "σουλτ", "τσαρλατ", "ορφ", "τσιγγ",
                        "τσοπ", "φωτοστεφ", "χ", "ψυχοπλ", "αγ", "γαλ", "γερ", "δεκ", "διπλ",
                        "αμερικαν", "ουρ", "πιθ", "πουριτ", "σ", "ζωντ", "ικ", "καστ", "κοπ",
                        "λιχ", "λουθηρ", "μαιντ", "μελ", "σιγ", "σπ", "στεγ", "τραγ", "τσαγ",
                        "φ", "ερ", "αδαπ", "αθιγγ", "αμηχ", "ανικ", "ανοργ", "απηγ", "απιθ",
                        "ατσιγγ", "βασ", "βασκ", "βαθυγαλ", "βιομηχ", "βραχυκ", "διατ", "διαφ",
                        "ενοργ", "θυσ", "καπνοβιομηχ", "καταγαλ", "κλιβ", "κοιλαρφ", "λιβ",
                        "μεγλοβιομηχ", "μικροβιομηχ", "νταβ", "ξηροκλιβ", "ολιγοδαμ",
                        "ολογαλ", "πενταρφ", "περηφ", "περιτρ", "πλατ", "πολυδαπ", "πολυμηχ",
                        "στεφ", "ταβ", "τετ", "υπερηφ", "υποκοπ", "χαμηλοδαπ", "ψηλοταβ"))

# Step 5c: -ετε.
ETE_PRE = _by_length("ησετε")
ETE_RULE = _Rule(("ετε",), "ετ", vowels=VOWELS_NO_UPSILON,
                 tail=("οδ", "αιρ", "φορ", "ταθ", "διαθ", "σχ", "ενδ", "ευρ", "τιθ", "υπερθ",
                       "ραθ", "ενθ", "ροθ", "σθ", "πυρ", "αιν", "συνδ", "συν", "συνθ", "χωρ",
                       "πον", "βρ", "καθ", "ευθ", "εκθ", "νετ", "ρον", "αρκ", "βαρ", "βολ",
                       "ωφελ"),
                 whole=("αβαρ", "βεν", "εναρ", "αβρ", "αδ", "αθ", "αν", "απλ", "βαρον", "ντρ",
                        "σκ", "κοπ", "μπορ", "νιφ", "παγ", "παρακαλ", "σερπ", "σκελ", "συρφ",
                        "τοκ", "υ", "δ", "εμ", "θαρρ", "θ"))

# Step 5d to 5f: -οντας, -ομαστε, -ιεστε / -εστε.
ONTAS_ENDINGS = _by_length("οντασ", "ωντασ")
OMASTE_ENDINGS = _by_length("ομαστε", "ιομαστε")
IESTE_RULE = _Rule(("ιεστε",), "ιεστ", whole=("π", "απ", "συμπ", "ασυμπ", "ακαταπ", "αμεταμφ"))
ESTE_RULE = _Rule(("εστε",), "εστ",
                  whole=("αλ", "αρ", "εκτελ", "ζ", "μ", "ξ", "παρακαλ", "προ", "νισ"))

# Step 5g: -ηκα.
IKA_PRE = _by_length("ηθηκα", "ηθηκεσ", "ηθηκε")
IKA_RULE = _Rule(("ηκα", "ηκεσ", "ηκε"), "ηκ",
                 tail=("σκωλ", "σκουλ", "ναρθ", "σφ", "οθ", "πιθ"),
                 whole=("διαθ", "θ", "παρακαταθ", "προσθ", "συνθ"))

# Step 5h: -ουσα.
OUSA_RULE = _Rule(("ουσα", "ουσεσ", "ουσε"), "ουσ",
                  tail=("ποδαρ", "βλεπ", "πανταχ", "φρυδ", "μαντιλ", "μαλλ", "κυματ", "λαχ", "ληγ",
                        "φαγ", "ομ", "πρωτ"),
                  whole=("φαρμακ", "χαδ", "αγκ", "αναρρ", "βρομ", "εκλιπ", "λαμπιδ", "λεχ", "μ",
                         "πατ", "ρ", "λ", "μεδ", "μεσαζ", "υποτειν", "αμ", "αιθ", "ανηκ", "δεσποζ",
                         "ενδιαφερ", "δε", "δευτερευ", "καθαρευ", "πλε", "τσα"))

# Step 5i: -αγα.
AGA_ENDINGS = _by_length("αγα", "αγεσ", "αγε")
AGA_NEVER = _by_length("ψοφ", "ναυλοχ")
AGA_RULE = _Rule((), "αγ",
                 tail=("οφ", "πελ", "χορτ", "λλ", "σφ", "ρπ", "φρ", "πρ", "λοχ", "σμην"),
                 whole=("αβαστ", "πολυφ", "αδηφ", "παμφ", "ρ", "ασπ", "αφ", "αμαλ", "αμαλλι",
                        "ανυστ", "απερ", "ασπαρ", "αχαρ", "δερβεν", "δροσοπ", "ξεφ", "νεοπ",
                        "νομοτ", "ολοπ", "ομοτ", "προστ", "προσωποπ", "συμπ", "συντ", "τ",
                        "υποτ", "χαρ", "αειπ", "αιμοστ", "ανυπ", "αποτ", "αρτιπ", "διατ", "εν",
                        "επιτ", "κροκαλοπ", "σιδηροπ", "λ", "ναυ", "ουλαμ", "ουρ", "π", "τρ",
                        "μ"))

# Steps 5j to 5m: -ησε, -ηστε, -ουνε, -ουμε.
ISE_RULE = _Rule(("ησε", "ησου", "ησα"), "ησ",
                 whole=("ν", "χερσον", "δωδεκαν", "ερημον", "μεγαλον", "επταν"))
ISTE_RULE = _Rule(("ηστε",), "ηστ",
                  whole=("ασβ", "σβ", "αχρ", "χρ", "απλ", "αειμν", "δυσχρ", "ευχρ", "κοινοχρ",
                         "παλιμψ"))
OUNE_RULE = _Rule(("ουνε", "ησουνε", "ηθουνε"), "ουν",
                  whole=("ν", "ρ", "σπι", "στραβομουτσ", "κακομουτσ", "εξων"))
OUME_RULE = _Rule(("ουμε", "ησουμε", "ηθουμε"), "ουμ",
                  whole=("παρασουσ", "φ", "χ", "ωριοπλ", "αζ", "αλλοσουσ", "ασουσ"))

# Step 6: -ματα becomes -μα; then, only if no earlier group removed
# anything, one ending of the general inflection list is removed.
MATA_ENDINGS = _by_length("ματα", "ματων", "ματοσ")
GENERAL_ENDINGS = _by_length(
    "α", "αγατε", "αγαν", "αει", "αμαι", "αν", "ασ", "ασαι", "αται", "αω", "ε", "ει", "εισ",
    "ειτε", "εσαι", "εσ", "εται", "ι", "ιεμαι", "ιεμαστε", "ιεται", "ιεσαι", "ιεσαστε",
    "ιομασταν", "ιομουν", "ιομουνα", "ιονταν", "ιοντουσαν", "ιοσασταν", "ιοσαστε", "ιοσουν",
    "ιοσουνα", "ιοταν", "ιουμα", "ιουμαστε", "ιουνται", "ιουνταν", "η", "ηδεσ", "ηδων", "ηθει",
    "ηθεισ", "ηθειτε", "ηθηκατε", "ηθηκαν", "ηθουν", "ηθω", "ηκατε", "ηκαν", "ησ", "ησαν",
    "ησατε", "ησει", "ησεσ", "ησουν", "ησω", "ο", "οι", "ομαι", "ομασταν", "ομουν", "ομουνα",
    "ονται", "ονταν", "οντουσαν", "οσ", "οσασταν", "οσαστε", "οσουν", "οσουνα", "οταν", "ου",
    "ουμαι", "ουμαστε", "ουν", "ουνται", "ουνταν", "ουσ", "ουσαν", "ουσατε", "υ", "υσ", "ω",
    "ων",
)

# Step 7: comparative and superlative endings.
COMPARATIVE_ENDINGS = _by_length("εστερ", "εστατ", "οτερ", "οτατ", "υτερ", "υτατ", "ωτερ", "ωτατ")


class _Word:
    """The word being stemmed and whether every group so far left it alone."""

    __slots__ = ("w", "untouched")

    def __init__(self, w: str):
        self.w = w
        self.untouched = True

    def cut(self, suffixes: _Suffixes, clears: bool = True) -> bool:
        if not self.w.endswith(suffixes.words):
            return False
        self.w = _cut(self.w, suffixes)
        if clears:
            self.untouched = False
        return True

    def add_if_whole(self, words, ending: str) -> bool:
        if self.w in words:
            self.w += ending
            return True
        return False

    def add_if_tail(self, tails: _Suffixes, ending: str) -> bool:
        if _longest(self.w, tails) is not None:
            self.w += ending
            return True
        return False

    def apply(self, rule: _Rule) -> bool:
        if not self.cut(rule.suffixes, rule.clears):
            return False
        if rule.restore and rule.restores(self.w):
            self.w += rule.restore
        return True


# The suffix lists above, indexed for matching.
_IZ_ENDINGS_SFX = _by_length(*IZ_ENDINGS)
_OTHIK_ENDINGS_SFX = _by_length(*OTHIK_ENDINGS)
_ISA_ENDINGS_SFX = _by_length(*ISA_ENDINGS)
_ISO_ENDINGS_SFX = _by_length(*ISO_ENDINGS)
_IST_ENDINGS_SFX = _by_length(*IST_ENDINGS)
_ISM_ENDINGS_SFX = _by_length(*ISM_ENDINGS)
_ARAK_ENDINGS_SFX = _by_length(*ARAK_ENDINGS)
_AK_ENDINGS_SFX = _by_length(*AK_ENDINGS)
_IDI_ENDINGS_SFX = _by_length(*IDI_ENDINGS)
_ISK_ENDINGS_SFX = _by_length(*ISK_ENDINGS)
_IDI_KEEP_ID_TAIL_SFX = _by_length(*IDI_KEEP_ID_TAIL)
_AD_KEEP_SFX = _by_length(*AD_KEEP)
_KOR_SFX = _by_length("κορ")


def _derivational_steps(x: _Word) -> None:
    if x.cut(_IZ_ENDINGS_SFX):
        x.add_if_whole(IZ_KEEP_I, "ι") or x.add_if_whole(IZ_KEEP_IZ, "ιζ")
    if x.cut(_OTHIK_ENDINGS_SFX):
        x.add_if_whole(OTHIK_KEEP_ON, "ων")
    if x.cut(_ISA_ENDINGS_SFX):
        x.add_if_whole(ISA_KEEP_I, "ι") or x.add_if_whole(ISA_KEEP_IS, "ισ")
    if x.cut(_ISO_ENDINGS_SFX):
        x.add_if_whole(ISO_KEEP_I, "ι")
    if x.cut(_IST_ENDINGS_SFX):
        x.add_if_whole(IST_KEEP_I, "ι") or x.add_if_whole(IST_KEEP_IST, "ιστ")
    if x.cut(_ISM_ENDINGS_SFX):
        if not (x.add_if_whole(ISM_KEEP_ISM, "ισμ") or x.add_if_whole(ISM_KEEP_I, "ι")):
            end = _longest(x.w, _ISM_SHORTEN)
            if end is not None:
                x.w = x.w[: len(x.w) - len(end)] + ISM_SHORTEN[end]
    if x.cut(_ARAK_ENDINGS_SFX):
        x.add_if_whole(ARAK_KEEP_ARAK, "αρακ")
    if x.cut(_AK_ENDINGS_SFX):
        (x.add_if_whole(AK_KEEP_AK, "ακ") or x.add_if_whole(AK_KEEP_ITS, "ιτσ")
         or x.add_if_tail(_KOR_SFX, "ιτσ"))
    if x.cut(_IDI_ENDINGS_SFX):
        x.add_if_whole(IDI_KEEP_ID_WHOLE, "ιδ") or x.add_if_tail(_IDI_KEEP_ID_TAIL_SFX, "ιδ")
    if x.cut(_ISK_ENDINGS_SFX):
        x.add_if_whole(ISK_KEEP_ISK, "ισκ")


def _inflection_steps(x: _Word) -> None:
    # 2a: -αδες keeps -αδ unless the rest ends with a listed kinship form.
    if x.apply(AD_RULE) and _longest(x.w, _AD_KEEP_SFX) is None:
        x.w += "αδ"
    x.apply(ED_RULE)
    x.apply(OUD_RULE)
    x.apply(EOS_RULE)
    x.apply(IA_RULE)
    x.apply(IK_RULE)
    # 5a
    if x.w == "αγαμε":
        x.w = "αγαμ"
    x.cut(AME_PRE)
    x.apply(AME_RULE)
    # 5b
    if x.cut(ANE_PRE):
        x.add_if_whole(ANE_PRE_KEEP, "αγαν")
    x.apply(ANE_RULE)
    # 5c
    x.cut(ETE_PRE)
    x.apply(ETE_RULE)
    # 5d
    if x.cut(ONTAS_ENDINGS):
        if x.w == "αρχ":
            x.w += "οντ"
        elif x.w.endswith("κρε"):
            x.w += "ωντ"
    # 5e
    if x.cut(OMASTE_ENDINGS) and x.w == "ον":
        x.w += "ομαστ"
    # 5f
    x.apply(IESTE_RULE)
    x.apply(ESTE_RULE)
    # 5g
    x.cut(IKA_PRE)
    x.apply(IKA_RULE)
    # 5h
    x.apply(OUSA_RULE)
    # 5j comes before 5i in the published order.
    x.apply(ISE_RULE)
    # 5i
    if x.cut(AGA_ENDINGS):
        if x.w.endswith("κολλ"):
            x.w += "αγ"
        elif _longest(x.w, AGA_NEVER) is None and AGA_RULE.restores(x.w):
            x.w += "αγ"
    x.apply(ISTE_RULE)
    x.apply(OUNE_RULE)
    x.apply(OUME_RULE)


def _final_steps(x: _Word) -> None:
    rest = _cut(x.w, MATA_ENDINGS)
    if rest is not None:
        x.w = rest + "μα"
    if x.untouched:
        x.cut(GENERAL_ENDINGS)
    x.cut(COMPARATIVE_ENDINGS)


def _fold(word: str) -> str:
    """The stemmer's own folding: lower case, accents and diaeresis removed,
    final sigma as 'σ'."""
    decomposed = unicodedata.normalize("NFD", word.lower())
    bare = "".join(ch for ch in decomposed if unicodedata.category(ch) != "Mn")
    return unicodedata.normalize("NFC", bare).replace("ς", "σ")


# Lower-case letters of the basic Greek alphabet (final sigma included).
_GREEK_WORD = re.compile("[α-ω]+")


def is_greek(word: str) -> bool:
    """True when every character is a letter of the basic Greek alphabet."""
    return bool(word) and _GREEK_WORD.fullmatch(word) is not None


@lru_cache(maxsize=200_000)
def stem(word: str) -> str:
    """Stem of one word; words not in Greek script come back unchanged."""
    if word is None:
        return None
    # Terms of the term stream are already folded; only other spellings
    # need the Unicode pass.
    w = word.replace("ς", "σ") if is_greek(word) else _fold(word)
    if not is_greek(w):
        return word
    if len(w) < 3:
        return w
    x = _Word(w)
    rest = _cut(x.w, _IRREGULAR)
    if rest is not None:
        x.w = rest + IRREGULAR_ENDINGS[_longest(w, _IRREGULAR)]
        x.untouched = False
    _derivational_steps(x)
    _inflection_steps(x)
    _final_steps(x)
    return x.w


@F.pandas_udf(StringType())
def _stem_batch(words: pd.Series) -> pd.Series:
    return words.map(stem, na_action="ignore")


def stem_terms(col: Column | str) -> Column:
    """Stems of a string column, computed on the executors in Arrow batches."""
    return _stem_batch(F.col(col) if isinstance(col, str) else col)
