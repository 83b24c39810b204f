"""Makes the repository root importable for every test folder."""
