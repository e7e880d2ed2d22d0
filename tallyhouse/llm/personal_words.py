"""Lexicon of word classes for PII detection in English, German, French and Spanish.

The CRF learns weights per class, so what it learns from one word generalises to the whole class.
Words are matched in lower case without punctuation, and each belongs to exactly one class.
"""

_RAW_WORD_CLASSES = {
    # Words that precede or follow a person's name.
    "title": """mr mrs ms miss mx dr doctor prof professor sir dame lady lord rev judge officer
        captain sergeant senator governor mayor president minister councillor inspector detective
        herr herrn frau mme mlle madame monsieur señor señora señorita sr sra srta doña""",
    "greeting": """dear hi hello hey thanks regards sincerely faithfully cheers wishes yours
        congratulations morning afternoon evening sorry love liebe lieber hallo grüße grüßen bonjour
        cordialement merci hola estimado estimada querido querida gracias saludos atentamente""",
    "role": """patient customer client tenant landlord resident applicant candidate employee student
        colleague friend neighbour neighbor manager director supervisor assistant secretary chair
        chairman spokesman spokeswoman spokesperson ceo founder owner author editor reporter nurse
        teacher coach lawyer solicitor accountant engineer technician agent witness defendant guest
        passenger cardholder holder sender recipient attendees wife husband partner son daughter
        brother sister mother father uncle aunt cousin kunde kundin kollege kollegin mieter
        ansprechpartner collègue locataire cliente paciente colega grandmother grandfather niece
        nephew girlfriend boyfriend widow flatmate roommate boss deputy treasurer auditor analyst
        consultant adviser architect electrician plumber builder caretaker cleaner driver surveyor
        dentist surgeon therapist scientist researcher economist historian journalist writer singer
        actor actress artist player chef attorney victim suspect buyer seller member volunteer""",
    "meeting": """ask asked meet met thank thanked tell told invite invited email emailed remind
        notify inform introduce hired interviewed cc attn attention""",
    "talking": """speak spoke spoken speaking talk talked meeting appointment interview lunch
        married assigned addressed forward forwarded belongs payable according behalf""",
    "authoring": """signed written approved reviewed prepared submitted reported founded led chaired
        edited translated presented posted handled examined treated witnessed photo""",
    "saying": """said says wrote writes replied explained added argued recalled complained confirmed
        agreed lives lived joined resigned retired died born aged who whose sagte schrieb wohnt
        écrit habite dijo escribió""",
    "naming": "name surname named nachname vorname nom prénom nombre apellido",
    "i": "i",
    "am": "am",
    "being_called": "i'm heiße heißt m'appelle s'appelle llamo",
    "possessive": "my his her your their our full mein meine ihr mon mi",
    # Words that indicate the type of a number. "calling" words may also precede a person's name.
    "calling": """call calls called calling ring rang dial text contact contacted reach reached
        anrufen rufen erreichen erreichbar appelez appeler contactez llame llamar llámame""",
    "phone": """tel ph phone telephone mobile mob cell cellphone landline fax hotline helpline
        whatsapp sms telefon telefonnummer handy tél téléphone portable teléfono móvil celular""",
    "card": "ending ends card visa mastercard",
    "reference": """order invoice receipt version build page chapter isbn serial ticket ref
        reference tracking part sku item batch case room flight id code total price amount
        rechnung bestellung facture commande factura pedido""",
    "number": "number no nr nummer numéro número",
    # Function words, which often start a sentence and are never names.
    "is": "is was ist est es",
    "by": "by",
    "to": "to with of",
    "and": "and or",
    "article": "the a an this that these those each every some any",
    "preposition": "in at on from for near into over under about after before during since",
    "small": """we you he she it they me us him them there please if when while but as then also
        however what where why how can could would should did do has have yes today yesterday
        tomorrow later now best kind many""",
    # Capitalised words that are not personal names and can end the name of another entity.
    "addressee": "madam sirs all everyone everybody team colleagues customers friends folks world",
    "date": """monday tuesday wednesday thursday friday saturday sunday january february march april
        may june july august september october november december montag dienstag mittwoch donnerstag
        freitag samstag sonntag januar februar märz juni juli oktober dezember""",
    "thing": """product company brand file project model server host app software device package
        domain table folder pro plus edition license licence act award prize""",
    "body": """inc ltd llc plc corp corporation gmbh group holdings bank university college school
        hospital institute foundation museum council committee department office service services
        support sales systems solutions technologies industries resources airlines press""",
    "place": """street st road rd avenue ave square bridge station airport hotel centre center city
        county river island bay valley building straße platz rue calle""",
    # Parts of personal names.
    "particle": "van von de da di bin",
    "given": """james john robert michael william david richard joseph thomas charles christopher
        daniel matthew anthony steven stephen paul andrew joshua kevin brian george edward jason
        ryan jacob eric jonathan peter patrick benjamin samuel alexander henry oliver harry tom tim
        bob mike chris simon adam luke liam noah mary patricia jennifer linda elizabeth barbara
        susan jessica sarah karen nancy lisa margaret sandra emily michelle amanda melissa rebecca
        laura amy anna anne emma helen rachel catherine katherine kate julia julie olivia hannah
        alice jane lucy sophie sophia claire hans klaus jürgen stefan andreas wolfgang markus lukas
        felix ursula monika petra sabine katrin lena jean pierre michel philippe jacques françois
        nicolas marie nathalie isabelle camille chloé josé juan carlos luis miguel javier antonio
        manuel pedro pablo diego maría maria carmen ana isabel lucía elena marta sara marco giuseppe
        giulia lars erik anders johan karin ingrid eva ivan dmitri olga natalia piotr mohammed
        muhammad ahmed ali omar hassan fatima aisha raj rahul amit priya wei hiroshi yuki steve dave
        jim joe dan ben sam matt nick andy tony greg jeff alex ian alan neil sean gary liz beth
        jenny katie carol diane ruth caroline charlotte natalie nicole megan fiona""",
    "surname": """smith jones williams brown taylor davis davies miller moore clark lewis walker
        wright evans roberts harris martin lee müller schmidt schneider fischer weber meyer becker
        dubois dupont durand moreau garcía garcia silva rossi wang li zhang chen liu kim nguyen
        singh kumar patel khan sato tanaka""",
}
WORD_CLASSES = {name: words.split() for name, words in _RAW_WORD_CLASSES.items()}

# Classes allowed anywhere in a name. The other classes can only be its last word.
NAME_PART_CLASSES = ("thing", "body", "place", "particle", "given", "surname")

# Classes that can be positive evidence of PII when they appear to its left or right.
# All other classes only count as negative evidence.
LEFT_CUE_CLASSES = (
    *(
        "title",
        "greeting",
        "role",
        "meeting",
        "talking",
        "authoring",
        "saying",
        "naming",
    ),
    *("i", "being_called", "calling", "phone", "card", "number", "given"),
)
RIGHT_CUE_CLASSES = ("saying", "meeting", "role")

# Classes whose meaning depends on one more word of context, as in "signed by" and "product name".
LINKING_CLASSES = (
    "is",
    "am",
    "by",
    "to",
    "naming",
    "number",
    "calling",
    "particle",
    "possessive",
)

# A full stop after one of these does not end the sentence.
ABBREVIATIONS = """mr mrs ms mx dr prof rev mme mlle sr sra srta attn
    tel tél ph mob ref no nr""".split()

# Common surname affixes across languages.
SURNAME_PREFIXES = ("mc", "mac", "o'", "al-")
SURNAME_SUFFIXES = (
    "son",
    "sen",
    "berg",
    "mann",
    "stein",
    "ez",
    "ski",
    "ska",
    "ov",
    "ova",
    "escu",
)
