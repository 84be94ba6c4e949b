"""Jobs that turn a corpus of documents and web pages into training data.

Each module holds one operator with its general interface; ``jobs`` applies
the operators to whole tables.  Nothing else in the library imports this
package.
"""
