"""Jobs that prepare large text collections for language-model training.

Nothing outside this package imports it; it borrows only general helpers from the rest.
"""
