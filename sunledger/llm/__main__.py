from sunledger.cli import jobs_of, main
from sunledger.llm import jobs

main(jobs=jobs_of(jobs))
