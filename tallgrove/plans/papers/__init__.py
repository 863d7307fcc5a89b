"""Jobs for document indexing, search, question routing and question answering."""
