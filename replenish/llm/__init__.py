"""Text corpus preprocessing for language-model training.

``quality_rules``       weakly supervised quality filtering by rule voting
``quality_grades``      an ordinal classifier fitted on graded ratings
``near_duplicates``     near-duplicate clustering with SimHash
``decontamination``     benchmark contamination detection
``personal_data``       PII detection and redaction
``licenses``            license notices
``chat``                conversion of chat logs to training text
``bpe``                 byte-pair encoding and decoding
``token_store``         compressed token files
``sharding``            deterministic shuffling and sharding
``queries``             entry points that run each operator on a directory of input tables

Document operators require an integer ``doc_id`` column and a ``text`` column. Added columns
overwrite input columns of the same name; filters return their input columns unchanged.
"""
