"""The competitor price mart and analyses of the underlying quotes."""
