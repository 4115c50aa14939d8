"""Reference data for detecting person and street names, including common given names by gender."""

FEMALE = "female_name"
MALE = "male_name"
GIVEN = "given_name"
FAMILY = "family_name"

# Common given names, grouped by gender and script.
GIVEN_NAMES = (
    (
        FEMALE,
        "Alice Anna Camille Carmen Claire Elena Elizabeth Emily Emma Hanne Ingrid Isabel Jane Jennifer Julia "
        "Karen Laura Linda Lucía Maria Marie Mary Mette Monika Nathalie Olivia Sabine Sarah Sofia Susan",
    ),
    (
        MALE,
        "Andreas Antonio Bob Carlos Charles Daniel David François Hans Henrik James Javier Jean Jens John José "
        "Joseph Juan Klaus Lars Luis Michael Nicolas Paul Peter Pierre Richard Robert Thomas William",
    ),
    (FEMALE, "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия"),
    (
        MALE,
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ),
    (FEMALE, "Αγγελική Βασιλική Γεωργία Ελένη Κατερίνα Μαρία Σοφία"),
    (MALE, "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος"),
)

# Honorifics, keyed by the gender they imply for the following given name. GIVEN is gender-neutral.
TITLES = {
    FEMALE: (
        "Mrs",
        "Ms",
        "Miss",
        "Frau",
        "Fru",
        "Mme",
        "Mlle",
        "Madame",
        "Sra",
        "Srta",
        "Señora",
        "госпожа",
    ),
    MALE: ("Mr", "Sir", "Herr", "Herrn", "Hr", "Monsieur", "Sr", "Señor", "господин"),
    GIVEN: ("Dr", "Prof"),
}

# Prefixes indicating that the following given name is part of a place name.
PLACE_WORDS = (
    "Fort",
    "Lake",
    "Mount",
    "Port",
    "Saint",
    "San",
    "Sankt",
    "Santa",
    "São",
    "St",
)

# Common Chinese family names and the honorifics that follow them.
HAN_FAMILY_NAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗"
HAN_TITLES = ("先生", "女士", "小姐", "太太")

# Family name suffixes that indicate gender.
GENDERED_ENDINGS = (
    "ová ova ov ska ski dóttir son ова ева ина ская ов ев ин ский ου ος".split()
)

# Gendered suffixes for synthetic given names, by script.
SYNTHETIC_NAME_ENDINGS = {
    "LATIN": {FEMALE: "a", MALE: "us"},
    "CYRILLIC": {FEMALE: "а", MALE: "ий"},
    "GREEK": {FEMALE: "α", MALE: "ος"},
}

# Street types by position: after the street name, before it, or attached as a suffix.
TRAILING_STREET_TYPES = ("Avenue", "Boulevard", "Drive", "Lane", "Road", "Street")
LEADING_STREET_TYPES = ("Avenida", "Calle", "Paseo", "avenue", "boulevard", "rue")
STREET_ENDINGS = ("allee", "gade", "gasse", "platz", "strasse", "straße", "vej", "weg")

# Maps each lowercased known name to (kind, all names of the same gender and script).
KNOWN_NAMES = {
    name: (kind, tuple(names.lower().split()))
    for kind, names in (*GIVEN_NAMES, (FAMILY, " ".join(HAN_FAMILY_NAMES)))
    for name in names.lower().split()
}
