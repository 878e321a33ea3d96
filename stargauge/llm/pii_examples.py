"""Generate training data for an unlabelled corpus by mixing synthetic PII with its vocabulary."""

import re
from functools import partial
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, punctuation

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, regexp_extract_all, xxhash64

from stargauge.llm.pii_patterns import Span, luhn_remainder
from stargauge.llm.pii_words import WORD_LISTS
from stargauge.sources.tables import create_small_dataframe

LABELLED_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

# Templates per entity kind. «» delimits the entity, # is a digit, (a|b) is a random choice, and
# a {placeholder} is expanded from `TEMPLATE_FRAGMENTS` or generated by `_ExampleGenerator`.
ENTITY_TEMPLATES = {
    "email": [
        "«{word}(|.{word}|.##|_{word}|##|+{word})@(|{word}.|{word}#.){word}.(com|org|net|de|io)»",
        "«{word}(|.{word}|##) [at] {word}( [dot] |.)(com|org|net|de|io)»",
        "«{word}(|.{word}|##)( (at) |(at)|[at]){word}( (dot) |(dot)|[dot]|.)(com|org|net|de|io)»",
        "«{word}(| dot {word}|.{word}|##) at {word} dot (com|org|net|de|io)»",
        "«{word}(| DOT {word}|.{word}|##) AT {word} DOT (com|org|net|de|io)»",
    ],
    "ip": [
        "«{octet}.{octet}.{octet}.{octet}»",
        "«(2001:0db8|{hex4}:{group}):{group}:{group}:{group}:{group}:{group}:{group}»",
        "«(fe80|2001:db8|fd##|{hex4}:{group}|{hex4}:{group}:{group})::{groups}{group}»",
    ],
    "card": ["(|card |card: )«{card}»"],
    "phone": [
        "«+(#|##) (###) ###-####»",
        "«+(#|##)( ### ### ####|-###-###-####| ## #### ####|##########| # ## ## ## ##)»",
        "(|{phone_cue} )«((###) ###-####|(###)###-####|(0#) #### ####|(0##) #### ####)»",
        "(|{phone_cue} )«(###-###-####|###.###.####|1-###-###-####|0# ## ## ## ##)»",
        "{phone_cue} «(### ### ####|0### #######|0#### ######|0## #### ####|##########|###-####)»",
        "{phone_cue} «(0##/#######|0###-#######|0## ########|0### ### ###|### ### ###)»",
    ],
    "id_number": [
        "(|{id_cue} )«###-##-####»",
        "(|IBAN |IBAN: )«(DE|FR|ES|AT|CH)##(##################| #### #### #### ####(| ##| ####))»",
        "(|IBAN |IBAN: )«(GB|NL|IE)##( {AA}{AA} #### ####(| ####) ##|{AA}{AA}##########(|####))»",
        "{id_cue} «(#########|###########|{A}########|{A}#######|{AA}######{A}|{AA}#######)»",
        "{id_cue} «(### ## ####|##-#######|########{A}|{AA} ## ## ## {A}|{A}###-####-####)»",
    ],
    "secret": [
        "{secret_cue}(=|: | = )«({hex}|{key}|{letters}|{Word}##)»",
        "{secret_cue}(=|: | = )(\"«{token}»\"|'«{token}»')",
        '"{secret_cue}": "«{token}»"',
        "({secret_cue}(| is| was| to)|Bearer) «({token}|{Word}##(|##)|{word}#(|##)|{Word}#{Word})»",
        "«(AKIA{upper16}|AKIA{upper16}|ghp_{key}|ghp_{letters})»",
        "«(sk-{key}|sk_live_{key}|xoxb-##########-{key}|AIza{key}|hf_{letters}|glpat-{key})»",
    ],
    "name": [
        "({Title}|{Title}.|{Title}(|.)|{title}.) «({Word}|{name}|{name})»",
        "(Dear|Hello|Hi|Hello,|(my|her|his) name is|I am|I'm|named|called|signed|Attn) «{name}»",
        "(Name|Contact|Author|From|To|Cc|Attn|Patient|Customer|Owner|Applicant|Signed): «{name}»",
        "(Regards|Best regards|Sincerely|Yours (truly|faithfully)|Thanks|Cheers|Best wishes),"
        "(\n|\n\n| )«{name}»",
        "(written|signed|prepared|reviewed|posted|sent|submitted|Photo) by «{name}»",
        "(|with |and |to |by |from |ask )«{known_name}»",
        "«{known_name}»",
    ],
    "address": [
        *["(||at |to |Address: )«{street}»"] * 2,
        "(|at |to |Address: )«{street}(|, (Apt|Suite|Unit) {house}), {town}»",
        "(|at |to |Adresse: )«{compound_street} {house}(|, (#####|####) {Word})»",
        "(|at |to )«(#|##|###)(|,) (rue|avenue|boulevard|place) (|de |de la |des |du ){Word}"
        "(| {Word})(|, ##### {Word})»",
        "(|at |to )«(Calle|Avenida|Via|Rua|Plaza) (|de ){Word}(|,) {house}(|, ##### {Word})»",
        "«(PO|P.O.) Box ##(|#|##)(|, {town})»",
    ],
    "birth_date": [
        "(born|born:|born on|born on the|born in {Word} on) «{date}»",
        "(b.|geboren am|né le|née le|nacido el|nacida el) «{date}»",
        "(DOB|birthdate|birthday)(:|| is) «{date}»",
        "(date of birth|birth date)(:|| is) «{date}»",
    ],
}
# Fragments shared by multiple templates.
TEMPLATE_FRAGMENTS = {
    "AA": "{A}{A}",
    "groups": "(||{group}:|{group}:{group}:|{group}:{group}:{group}:)",
    "token": "({hex}|{key}|{letters})",
    "phone_cue": "((call|ring|text|reach)(| me| us| her| him)(| at| on)|dial"
    "|(phone|tel|telephone|mobile|cell|fax|phone number|Telefon)(:|.|| is))",
    "id_cue": "(SSN|social security|passport|tax ID|ID|licence|license|insurance|account|identity)"
    "(| number| number| no.)(|:| is)",
    "secret_cue": "(password|passwd|pwd|passphrase|secret|token|key|api_key|apikey|API key"
    "|access_token|auth_token|secret_key|client_secret|DB_PASSWORD|private_key)",
    "surname": "({Word}|{Word}|{Family}|{Family}|({A}. {Word}|{Word}-{Word}|O'{Word}|Mc{Word}))",
    "known_name": "({Given} {surname}|{Given} {surname}|{Word} {Family})",
    "name": "({Word} {Word}|{Word} {surname}|{known_name})",
    "house": "(#|##|##|###|####|#(|#|##)({A}|a|b))",
    "street": "{house} (||||North |West |South |East )({Word}|{Word}|{Word} {Word}|#th|##nd)"
    " {Street}",
    "compound_street": "({Word}(straße|straße|strasse|weg|gasse|platz|allee|str.|straat|gracht)"
    "|{Word} (Straße|Allee))",
    "town": "{Word}(|| {Word})(|, {AA} #####| {AA} #####| {A}(|{A})# #{AA})",
    "day": "(#|1#|2#)",
    "year": "(19##|20##)",
    "date": "({year}-0#-1#|(0#|#)/(1#|#)/({year}|{year}|##)|(1#|#).(0#|#).{year}|1#-0#-{year}"
    "|{day}(||th|st|nd|rd|.|th of) {Month} {year}|{Month} {day}(||th|st|nd|rd)(,|,|) {year})",
}
# Hard negatives: text that resembles PII but is not.
DECOY_TEMPLATES = [
    "(version |Version |v|release |{Word} |{WORD} |{WORD}-{WORD} )(#|#.#|#.##.#)",
    "(|on |since |posted )(20##-0#-1#|0#/1#/20##|1#.0#.20##|19##|19##-20##|1#:##|1#:##:##)",
    "($|€|)(#|##|###|#,###|#,###,###|##.##|###.###)(|%| km)",
    "(|order |item |page |no. )(####|######|########|##########|##-###|###-####)",
    "(## ## ###|### ### ##|# # # #|#### ####|#.# #.# #.#)",
    "(9##.{octet}.{octet}.{octet}|{octet}.{octet}.4##.{octet}|#.#.#.#.#)",
    "{bad_card}",
    "ISBN 978-#-####-####-#",
    "(|commit |sha |checksum )({hex}|{hex4})",
    "({word}=##|{word} = {word}|{word}: {Word}|{word}#|@{word}|{word} @ ##)",
    "(https://|www.|){word}.(com|org|net)(|/{word}|/####)",
    "({Word} {Word}|{Word} {Word} {Word}|{WORD} {WORD}|{WORD}{WORD}{WORD}{WORD}|## {Word} {Word})",
    "(Copyright|(c)|in) (19|20)## {Word}(| {Word})",
    "{word} at (at|{word}|{word} at|{word} {word} at) {word}",
    "{stutter}",
    "({A}{Word}|{Word}{Word}|{word}{Word}|{stutter})",
    "(|on |since |until |updated |published on |founded on |Date: |due ){date}",
    "(the|in|of|from|at|by|with) {Word}(| {Word}| {Word} {Word})",
    *["(|\n|. ){Plain}(| {Plain}| {Plain}| {Plain} {Plain})(||.)"] * 3,
    "(|at |to |in ){house} {Word}(| {Word})",
    "(Contact|From|To|Thanks|Hello|Name|Dear)(:|,|) {word} {word}",
    "(model|flight|room|code|SKU) ({AA}####|{A}##|{A}###-##)",
    "({word}::{word}|{word}:{word}|#:##|#:#)",
    "(the|a|your|my) (name|password|token|secret|key|dot)(| is| of|,|. {Word})",
]
# Tokens typical of code, tables and other non-prose text.
NOISE_TEMPLATE = "({word}|{word}|{Word}|{WORD}|{word}_{word}|#|##|###|####|##{word}|{sign}|{sign}|{sign})"
_WEIGHTED_KINDS = [
    kind
    for kind, templates in ENTITY_TEMPLATES.items()
    for _ in range(len(templates) + 2)
]
_COMMON_WORDS = (
    "the of and to in a is that it was for on are as with at be this from or by we you please"
    " contact me here more today write see about our new"
).split()


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 16_000, max_sample_docs: int = 200, seed: int = 0
) -> DataFrame:
    """Generate ``text, spans`` rows that mix synthetic entities and hard negatives with filler.

    Filler words come from a hash-based sample of at most ``max_sample_docs`` documents, up to 100
    words from each, so the model learns that the corpus vocabulary is not PII. The corpus may be
    empty.
    """
    hash_bucket = pmod(xxhash64(lit(seed), "text"), lit(max(docs.count(), 1)))
    lowercase_words = regexp_extract_all("text", lit(r"(?<!\S)\p{Ll}{1,30}(?!\S)"), 0)
    sampled_df = docs.filter(col("text").isNotNull() & (hash_bucket < max_sample_docs))
    word_lists_df = sampled_df.select(
        F.slice(lowercase_words, 1, 100).alias("words")
    ).distinct()
    sample_rows = word_lists_df.orderBy(xxhash64("words")).take(max_sample_docs)
    words = [word for row in sample_rows for word in row.words]
    generator = _ExampleGenerator(
        Random(seed), words + _COMMON_WORDS * (1 + len(words) // 200)
    )
    examples = (generator.example() for _ in range(n_examples))
    return create_small_dataframe(
        docs.sparkSession, examples, f"text string, spans {LABELLED_SPANS_SCHEMA}"
    )


class _ExampleGenerator:
    def __init__(self, rng: Random, words: list[str]):
        self._random, self._words = rng, words
        self._fillers = {
            "word": self._word,
            "Word": lambda: self._word().capitalize(),
            "WORD": lambda: self._word().upper(),
            "Plain": lambda: rng.choice([rng.choice(words), self._word()]).capitalize(),
            "A": lambda: rng.choice(ascii_uppercase),
            **{
                name: partial(rng.choice, word_list)
                for name, word_list in WORD_LISTS.items()
            },
            "title": lambda: rng.choice(["mr", "mrs", "ms", "dr"]),
            "group": lambda: self._characters(
                digits + "abcdef", rng.choice([1, 2, 3, 4, 4, 4])
            ),
            "sign": lambda: rng.choice(punctuation + '()()..,"\n')
            * rng.choice([1, 1, 1, 3]),
            "stutter": self._stutter,
            "octet": lambda: str(rng.randrange(256)),
            "hex4": lambda: self._characters(digits + "abcdef", 4),
            "hex": lambda: self._characters(digits + "abcdef", rng.randint(12, 48)),
            "key": lambda: self._characters(
                digits + ascii_letters, rng.randint(16, 64)
            ),
            "letters": lambda: self._characters(ascii_letters, rng.randint(24, 80)),
            "upper16": lambda: self._characters(digits + ascii_uppercase * 2, 16),
            "card": lambda: self._card(0),
            "bad_card": lambda: self._card(rng.randint(1, 9)),
        }

    def example(self) -> tuple[str, list[Span]]:
        text, spans = self._prose(), []
        text = self._random.choice([text, text[:1].upper() + text[1:]])
        for _ in range(self._random.randint(1, 2)):
            kind = (
                self._random.choice(_WEIGHTED_KINDS)
                if self._random.random() < 0.6
                else None
            )
            phrase = self._fill(
                self._random.choice(ENTITY_TEMPLATES.get(kind, DECOY_TEMPLATES))
            )
            if kind:
                start = phrase.index("«")
                end = phrase.index("»") - 1
                spans.append(Span(kind, len(text) + start, len(text) + end))
            separator = self._random.choice([" ", " ", " ", ", ", ". ", ".\n", "\n"])
            text += re.sub("[«»]", "", phrase) + separator + self._prose()
        if self._random.random() < 0.4:
            text += self._fill(
                f"{NOISE_TEMPLATE}( |{{sign}}|{{sign}} )" * self._random.randint(1, 10)
            )
        return text, spans

    def _fill(self, template: str) -> str:
        def resolve_choice(choice: re.Match) -> str:
            """Pick a random option, or temporarily escape literal parentheses (no ``|`` inside)."""
            options = choice[1].split("|")
            return self._random.choice(options) if options[1:] else f"⟨{choice[1]}⟩"

        def expand_placeholder(match: re.Match) -> str:
            return (
                self._fill(TEMPLATE_FRAGMENTS[match[1]])
                if match[1] in TEMPLATE_FRAGMENTS
                else self._fillers[match[1]]()
            )

        while "(" in template:
            template = re.sub(r"\(([^()]*)\)", resolve_choice, template)
        template = re.sub("#", lambda _: self._random.choice(digits), template)
        return re.sub(
            r"\{(\w+)\}",
            expand_placeholder,
            template.replace("⟨", "(").replace("⟩", ")"),
        )

    def _prose(self) -> str:
        """Generate a few filler words.

        About half are out of vocabulary, so the model does not rely on known context words.
        """
        text = ""
        for word in self._random.choices(self._words, k=self._random.randint(0, 4)):
            word = self._random.choice([word, self._word()])
            text += word.capitalize() if text.endswith((". ", "\n")) else word
            text += self._random.choices([" ", ", ", ". ", ".\n"], [14, 2, 3, 1])[0]
        return text

    def _word(self) -> str:
        return self._characters(ascii_lowercase, self._random.randint(2, 9))

    def _stutter(self) -> str:
        """Repeat a single word, often the "at" or "dot" used in obfuscated email addresses."""
        word = self._random.choice(["at", "dot", self._random.choice(self._words)])
        word = self._random.choice([word, word, word.capitalize()])
        return " ".join([word] * self._random.randint(3, 20))

    def _characters(self, alphabet: str, length: int) -> str:
        return "".join(self._random.choices(alphabet, k=length))

    def _card(self, remainder: int) -> str:
        payload = self._characters(digits, self._random.choice([14, 15, 15, 15]))
        number = payload + str((remainder - luhn_remainder(payload + "0")) % 10)
        return self._random.choice(["", "", " ", "-"]).join(
            re.findall(".{1,4}", number)
        )
