"""Inputs that every operator has to stand."""

# Made-up texts with the oddities that every operator has to stand.
ODD_TEXTS = [None, "", " ", "a", "\n\n", "x " * 3, "Ünï ö b  c\td\n e ", "é ́a \U0001f600‍\U0001f600",
             "it's we'll 12345 ... !!", "<|endoftext|> a<|endoftext|>b  <|endoftext|>", "z" * 3000, "\x1c\x85 q\r\nr ",
             "repeated row", "repeated row", "\x00 nul", " lead", "trail ", "ab " * 5000]
