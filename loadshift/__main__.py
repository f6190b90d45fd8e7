from loadshift.cli import main

main()
