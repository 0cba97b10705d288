"""Word lists for detecting person names, addresses and dates of birth, and for generating surrogate values."""

# Common given names that are not also ordinary words, keyed by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Amanda Amélie Angela Anna Barbara Camille Carmen Catherine Charlotte Chloé Claire
        Claudia Cristina Elena Elizabeth Emily Emma Fatima Francesca Greta Hannah Helen Ingrid Isabel Jane Jennifer
        Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria María Marie Marta Mary Michelle Monika
        Nathalie Olivia Patricia Petra Priya Rachel Rebecca Sabine Sandra Sarah Sofia Sophie Susan Ursula""",
    (
        "latin",
        "male",
    ): """Ahmed Alejandro Alexander Andreas Andrew Anthony Antonio Brian Carlos Charles Christopher
        Daniel David Diego Edward Francisco François George Giovanni Hans Henry Jacques James Javier John Jorge José
        Joseph Juan Jürgen Kevin Klaus Luis Lukas Manuel Matthew Michael Miguel Mohammed Nicolas Pablo Paul Pedro Peter
        Philippe Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang""",
    (
        "cyrillic",
        "female",
    ): "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Игорь Максим Михаил Николай Павел Сергей",
    ("greek", "female"): "Αγγελική Βασιλική Δήμητρα Ειρήνη Ελένη Ιωάννα Κατερίνα Μαρία",
    (
        "greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}

# Honorifics that precede a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra Srta Господин Госпожа"

# Street types that follow the street name, precede it, or form a compound with it. Preserved in surrogates.
STREET_TYPE_SUFFIXES = "Street St Avenue Ave Road Rd Boulevard Blvd Lane Drive Terrace"
STREET_TYPE_PREFIXES = "Rue Avenue Boulevard Impasse Chemin Calle Avenida Paseo"
STREET_ENDINGS = "straße strasse gasse allee platz weg"
STREET_PARTICLES = "de del des du la las le los"

# Context keywords that mark the following date as a date of birth.
BIRTH_CUES = (
    "born",
    "born on",
    "date of birth",
    "DOB",
    "geboren am",
    "né le",
    "née le",
    "nacida el",
    "nacido el",
)

# Consonants and vowels used to generate surrogate family names, keyed by script.
SYLLABLE_LETTERS = {
    "latin": ("bdfgklmnprstvz", "aeiou"),
    "cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "greek": ("βγδζκλμνπρτφ", "αειο"),
}

# Family name suffixes that indicate gender. Preserved in surrogates.
GENDERED_ENDINGS = """ова ева ина ская ов ев ин ский ova ová eva ska ski sky ov ev ος ός ης ής ας άς ου ού"""
