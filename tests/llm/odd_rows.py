"""Rows with everything that real tables may hold."""

#: Made up for the tests; no text, name or credential in it is real.
ROWS = [
    (1, "The quick brown fox jumps over the lazy dog and runs away", "en", "a"),
    (2, "The quick  brown fox\njumps over the lazy dog and runs away", "en", None),
    (2, "The quick  brown fox\njumps over the lazy dog and runs away", "en", None),
    (3, "the quick brown fox jumps over the lazy dog and runs away", None, "b"),
    (4, None, "en", "a"), (5, "", "de", "b"), (6, " \t ", "de", "b"), (7, "12 34 !?", "fr", "c"),
    (8, "Der schnelle braune Fuchs springt über den faulen Hund und läuft davon", "de", "c"),
    (9, "Le renard brun saute par-dessus le chien paresseux et s'en va", "fr", "a"),
    (10, "a" * 3000 + " " + "word " * 2000, "en", "a"), (11, "\U0001F600 \x1c x", "en", "c"),
    (None, "no id here", "en", "b"), (12, "12 34 !?", "fr", "c"),
]
