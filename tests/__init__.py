"""Library test suite. All names, card numbers, phone numbers and files are synthetic."""
