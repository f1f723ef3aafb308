"""Jobs that turn web pages and raw documents into training data for a language model.

Every operator takes a DataFrame and reads only the columns it documents. Operators that return
the input rows pass all other columns through, but an output column overwrites any input column
with the same name.
"""
