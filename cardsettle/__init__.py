"""Settlement statements of a card acquirer on Spark.

Reads fixed-width statement files, validates and types every field, loads
them all-or-nothing per file into a star schema with a file ledger, and
reports the merchant discount fee by card product, month and installment
class, including repricing under proposed rate cards.
"""
