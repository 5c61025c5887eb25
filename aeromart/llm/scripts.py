"""Reference data on names, letters and digits for PII detection and replacement."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Script:
    """A writing system with upper and lower case. Name and suffix lists are space-separated."""

    name: str
    vowels: str
    consonants: str
    female_names: str
    male_names: str
    # Suffixes for synthetic names, in order: female given, male given, female family, male family.
    endings: str


# Common given names that are not also everyday words. Latin comes last and is the fallback for any other script.
SCRIPTS = (
    Script(
        "Cyrillic",
        "аеиоу",
        "бвгдзклмнпрст",
        "анна мария елена ольга наталья ирина татьяна светлана екатерина юлия",
        "иван сергей алексей дмитрий андрей михаил николай владимир александр павел",
        "ина ан ова ов",
    ),
    Script(
        "Greek",
        "αεηιο",
        "βγδκλμνπρτ",
        "μαρία ελένη κατερίνα σοφία γεωργία δήμητρα ειρήνη άννα",
        "γιώργος γιάννης νίκος δημήτρης κώστας βασίλης χρήστος πέτρος",
        "ία ης οπούλου όπουλος",
    ),
    Script(
        "Latin",
        "aeiou",
        "bcdfghjklmnprstvz",
        "alice ana anna barbara camille carmen claire claudia elena elizabeth emily emma fatima hannah isabel jane"
        " jennifer jessica julia karen laura linda lisa lucía maria maría marie mary monika nathalie olivia patricia"
        " priya sabine sarah sofia sophie susan",
        "ahmed alejandro andreas andrew antonio carlos charles daniel david françois george hans jacques james javier"
        " john josé joseph juan jürgen kevin klaus luis manuel matthew michael miguel mohammed nicolas paul pedro"
        " peter pierre richard robert stefan thomas william",
        "ina an son son",
    ),
)

# Honorifics, grouped by the gender they imply.
FEMALE_TITLES = "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа Κυρία".split()
MALE_TITLES = "Mr Herr Herrn Monsieur Señor Sr Господин Κύριος".split()
TITLES = [*FEMALE_TITLES, *MALE_TITLES, "Dr", "Prof"]

# The digits 0 to 9 in ASCII, Arabic, Persian, Devanagari, Bengali and full-width form.
DIGITS = "".join(
    chr(base + digit)
    for base in (0x30, 0x660, 0x6F0, 0x966, 0x9E6, 0xFF10)
    for digit in range(10)
)
