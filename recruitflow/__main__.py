from recruitflow.cli import main

main()
