"""Parse published finance reports into a typed panel of counties by fiscal year."""
