from gleanery.cli import main
from gleanery.llm import queries
from gleanery.registry import get_module_queries

if __name__ == "__main__":
    main(jobs=list(get_module_queries(queries).values()))
