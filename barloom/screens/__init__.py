"""Market screens: the strong-trend screen with its variants, and screens written in SQL."""
