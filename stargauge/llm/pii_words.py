"""Small gazetteers of capitalised words that indicate PII."""

# Common given and family names, honorifics, street suffixes and month names.
WORD_LISTS = {
    "Given": """
        Adam Ahmed Aisha Alex Ali Alice Amanda Amy Ana Andrew Anna Anne Anthony Antonio Barbara Ben
        Bob Brian Carlos Carol Catherine Charles Chris Christopher Claire Daniel David Elena
        Elizabeth Emily Emma Eric Eva Fatima Frank George Hannah Hans Helen Henry Ivan Jack James
        Jane Jean Jennifer Jessica John Jose Joseph Juan Julia Karen Kate Kevin Laura Linda Lisa
        Lucy Luis Marco Margaret Maria Marie Mark Martin Mary Matthew Michael Michelle Mohammed
        Nancy Olga Oliver Olivia Omar Patricia Paul Peter Pierre Priya Rachel Raj Rebecca Richard
        Robert Sam Sandra Sarah Sofia Sophie Stephen Steven Susan Thomas Tom Wei William Yuki
    """.split(),
    "Family": """
        Adams Allen Anderson Baker Brown Campbell Carter Chen Clark Davis Doe Dubois Evans Garcia
        Gonzalez Harris Hernandez Ivanov Jackson Johnson Jones Khan Kim Kumar Lee Lewis Lopez
        Martinez Meyer Miller Moore Müller Murphy Nguyen Patel Roberts Robinson Rodriguez Rossi
        Schmidt Silva Singh Smith Tanaka Taylor Thompson Walker Wang Williams Wilson Wright Zhang
    """.split(),
    "Title": """
        Mr Mrs Ms Miss Mx Dr Prof Professor Doctor Sir Judge Rev Herr Frau Mme Sr Sra
    """.split(),
    "Street": """
        Street Avenue Road Lane Drive St Ave Rd Boulevard Blvd Court Place Way Terrace Square Close
    """.split(),
    "Month": """
        January February March April May June July August September October November December Jan
        Feb Mar Apr Jun Jul Aug Sep Sept Oct Nov Dec
    """.split(),
}
